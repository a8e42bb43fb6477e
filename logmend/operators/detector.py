"""Learn from fault labels to flag likely faults in an unlabelled log.

Each row gets a *signature* of yes/no features that the repair rules look at:

* ``ts_missing``   the timestamp is NULL;
* ``ts_future``    the timestamp is after the cutoff;
* ``res_missing``  the resource is NULL;
* ``key_repeated`` another row has the same (case, activity, timestamp);
* ``later_twin``   such a row has a smaller ``event_id`` (copies get new ids);
* ``act_repeated`` the case has the activity more than once;
* ``res_unusual``  the resource is not the activity's commonest one;
* ``pair_rare``    the resource hardly ever performs the activity, however either is
  spelt: a sign that the event carries another event's name.

Training counts labels per signature (one aggregate over the labelled log);
the model is the commonest label of each signature with its share, at most
2^8 rows, broadcast at prediction time.  Features need per-key and per-case
counts, computed as map-side combined aggregates and joined back, so a hot
case or a key repeated across many rows is split by adaptive execution rather
than landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmend.operators.lookup import collect_bounded, lookup_join
from logmend.operators.orders import normal_form
from logmend.operators.repair import activity_resource_mode, as_of_literal

FEATURES = ["ts_missing", "ts_future", "res_missing", "key_repeated", "later_twin",
            "act_repeated", "res_unusual", "pair_rare"]
# Share of an activity's events below which a resource counts as rare for it.
RARE_SHARE = 0.05
NO_ISSUE = "NONE"


def _count_join(rows: DataFrame, log: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add to ``rows`` of ``log`` ``name`` (rows sharing the row's values of ``keys``, NULLs equal) and
    ``name + "_first"`` (their smallest ``event_id``)."""
    renamed = {k: f"_{name}_{k}" for k in keys}
    counts = log.groupBy(*keys).agg(F.count(F.lit(1)).alias(name),
                                    F.min("event_id").alias(f"{name}_first"))
    counts = counts.select(*[F.col(k).alias(renamed[k]) for k in keys], name, f"{name}_first")
    cond = [rows[k].eqNullSafe(counts[renamed[k]]) for k in keys]
    return rows.join(counts, cond, "left").drop(*renamed.values())


def _rare_pairs(log: DataFrame) -> DataFrame:
    """Pairs of activity and resource, in normal form, that few of the activity's events have."""
    pairs = log.groupBy(*_forms()).agg(F.count(F.lit(1)).alias("_n")).where(
        "_activity is not null and _resource is not null")
    share = F.col("_n") / F.sum("_n").over(Window.partitionBy("_activity"))
    return pairs.withColumn("_share", share).where(F.col("_share") < RARE_SHARE).select(
        "_activity", "_resource", F.lit(True).alias("_rare"))


def _forms() -> list[Column]:
    return [normal_form(F.col(c)).alias(f"_{c}") for c in ("activity", "resource")]


def features(log: DataFrame, as_of=None, modes: DataFrame | None = None) -> DataFrame:
    """``log`` plus the boolean feature columns."""
    cutoff = as_of_literal(as_of)
    if modes is None:
        modes = activity_resource_mode(log.select("activity", "resource"))
    with_keys = _count_join(log, log, ["case_id", "activity", "timestamp"], "_n_key")
    with_acts = _count_join(with_keys, log, ["case_id", "activity"], "_n_act")
    lookup = modes.where(F.col("activity").isNotNull()).select(
        "activity", F.col("mode_resource").alias("_mode"))
    with_mode = lookup_join(with_acts, lookup, "activity", "left").select("*", *_forms())
    with_mode = lookup_join(with_mode, _rare_pairs(log), ["_activity", "_resource"], "left")
    ts = F.col("timestamp")
    return with_mode.select(
        *log.columns,
        ts.isNull().alias("ts_missing"),
        F.coalesce(ts > cutoff, F.lit(False)).alias("ts_future"),
        F.col("resource").isNull().alias("res_missing"),
        (F.col("_n_key") > 1).alias("key_repeated"),
        (F.col("event_id") > F.col("_n_key_first")).alias("later_twin"),
        (F.col("case_id").isNotNull() & (F.col("_n_act") > 1)).alias("act_repeated"),
        F.coalesce(F.col("resource") != F.col("_mode"), F.lit(False)).alias("res_unusual"),
        F.col("_rare").isNotNull().alias("pair_rare"),
    )


def train(featured: DataFrame, label: str = "issue_type") -> DataFrame:
    """Model: per signature, the commonest label (``NONE`` for untouched rows),
    its share of the signature's rows and the number of rows seen."""
    labelled = featured.withColumn("_label", F.coalesce(F.col(label), F.lit(NO_ISSUE)))
    counts = labelled.groupBy(*FEATURES, "_label").agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(*FEATURES).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_label").alias("label"))).alias("_b"),
        F.sum("_n").alias("support"),
    )
    return best.select(
        *FEATURES, F.col("_b.label").alias("predicted_issue"),
        (-F.col("_b.neg") / F.col("support")).alias("confidence"),
        F.col("support").cast("bigint"),
    )


def predict(featured: DataFrame, model: DataFrame) -> DataFrame:
    """Attach ``predicted_issue`` and ``confidence``; unseen signatures get NULL."""
    # One row per signature of the boolean features: at most 2^len(FEATURES).
    local = collect_bounded(model.drop("support"), 2 ** len(FEATURES))
    return featured.join(F.broadcast(local), FEATURES, "left")
