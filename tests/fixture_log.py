"""The hand-worked 18-row dirty log: every repair rule shows on a few rows.

The rows are made up for the tests.  Cases pin these behaviours:
A a missing time takes the case's latest time; B missing and future times in
one case; C the first twin wins although its resource is NULL; D the mode
ignores channel and an all-NULL activity gets Unknown; E a wrong activity
stays wrong and a tied mode goes to the smallest value; F a case with no
valid time stays NULL; G truncation to seconds creates a duplicate; H a
duplicate with a corrupted time survives.
"""

from __future__ import annotations

import datetime as dt

from logmend.schema import ORDER_EVENTS_SCHEMA

D = dt.datetime
AS_OF = D(2026, 1, 1)

ROWS = [
    (1, "A", "Order Placed", D(2025, 1, 1, 10), "Website", "Online", None),
    (2, "A", "Picking", None, "Warehouse_Staff", "Online", "MISSING_TIMESTAMP"),
    (3, "A", "Dispatch", D(2025, 1, 1, 10, 30), "Logistics", "Online", None),
    (4, "B", "Order Placed", D(2025, 1, 2, 9), "Website", "Online", None),
    (5, "B", "Picking", D(2027, 6, 1), "Warehouse_Staff", "Online", "FUTURE_TIMESTAMP"),
    (6, "B", "Packing", None, "Warehouse_Staff", "Online", "MISSING_TIMESTAMP"),
    (7, "C", "Order Placed", D(2025, 1, 3, 8), None, "Marketplace", "NULL_RESOURCE"),
    (8, "C", "Order Placed", D(2025, 1, 3, 8), "Marketplace_API", "Marketplace", "DUPLICATE_EVENT"),
    (9, "D", "Picking", D(2025, 1, 4, 11), None, "ClickCollect", "NULL_RESOURCE"),
    (10, "D", "Ready for Collection", D(2025, 1, 4, 12), None, "ClickCollect", "NULL_RESOURCE"),
    (11, "E", "Dispatch", D(2025, 1, 5, 13), "Warehouse_Staff", "Online", "WRONG_SEQUENCE"),
    (12, "E", "Dispatch", D(2025, 1, 5, 14), None, "Online", "NULL_RESOURCE"),
    (13, "F", "Order Placed", None, "Website", "Online", "MISSING_TIMESTAMP"),
    (14, "G", "Packing", D(2025, 1, 6, 15, 0, 0, 100000), "Warehouse_Staff", "Online", None),
    (15, "G", "Packing", D(2025, 1, 6, 15, 0, 0, 900000), "Warehouse_Staff", "Online", None),
    (16, "H", "Order Placed", D(2025, 1, 7, 16), "Website", "Online", None),
    (17, "H", "Order Placed", D(2027, 6, 1), "Website", "Online", "FUTURE_TIMESTAMP"),
    (18, "H", "Packing", D(2025, 1, 7, 17), "Warehouse_Staff", "Online", None),
]

# Expected (timestamp text, resource) after the repair; absent ids are dropped.
CLEANED = {
    1: ("2025-01-01 10:00:00", "Website"),
    2: ("2025-01-01 10:30:00", "Warehouse_Staff"),
    3: ("2025-01-01 10:30:00", "Logistics"),
    4: ("2025-01-02 09:00:00", "Website"),
    5: ("2025-01-02 09:00:00", "Warehouse_Staff"),
    6: ("2025-01-02 09:00:00", "Warehouse_Staff"),
    7: ("2025-01-03 08:00:00", "Website"),
    9: ("2025-01-04 11:00:00", "Warehouse_Staff"),
    10: ("2025-01-04 12:00:00", "Unknown"),
    11: ("2025-01-05 13:00:00", "Warehouse_Staff"),
    12: ("2025-01-05 14:00:00", "Logistics"),
    13: (None, "Website"),
    14: ("2025-01-06 15:00:00", "Warehouse_Staff"),
    15: ("2025-01-06 15:00:00", "Warehouse_Staff"),
    16: ("2025-01-07 16:00:00", "Website"),
    17: ("2025-01-07 17:00:00", "Website"),
    18: ("2025-01-07 17:00:00", "Warehouse_Staff"),
}


def dirty_log(spark):
    loaded = D(2025, 2, 1)
    return spark.createDataFrame(
        [r[:6] + ("North", r[6], loaded, None) for r in ROWS], ORDER_EVENTS_SCHEMA)
