"""Licences in short notices, in whole licence texts and in very long texts."""

import pytest

from logmend.llm.licences import find_licences

NOTICES = {
    "Made available under the terms of the Eclipse Public License v2.0": "EPL-2.0",
    "Covered by the Common Development and Distribution License (CDDL) version 1.1": "CDDL-1.1",
    "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
    "Licensed under the SIL Open Font License, Version 1.1.": "OFL-1.1",
    "License :: OSI Approved :: MIT License": "MIT",
    "SPDX-License-Identifier: CC0-1.0": "CC0-1.0",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
    "SPDX-License-Identifier: (Apache-2.0 OR MIT)": "Apache-2.0 OR MIT",
    "GNU Lesser General Public License version 2.1": "LGPL-2.1",
    "Permission is granted to anyone to use this software for any purpose,\nincluding commercial "
    "applications, subject to these restrictions:\n\n1. The origin must not be misrepresented.\n"
    "2. Altered source versions must be plainly marked as such.": "Zlib",
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose is hereby "
    "granted, provided that the above copyright notice and this\npermission notice appear in all "
    "copies.": "ISC",
}

# Outlines of whole texts: first sentence, other licences named on the way, last sentence.
WHOLE = {
    "GPL-3.0": ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007",
                "Version 3 of the GNU Affero General Public License, version 3, may be linked.",
                "END OF TERMS AND CONDITIONS"),
    "GPL-2.0": ("GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991",
                "GNU General Public License, either version 2 of the License, or (at your option) any "
                "later version.",
                "If this is what you want to do, use the GNU Lesser General\nPublic License instead of "
                "this License."),
    "MPL-2.0": ("Mozilla Public License Version 2.0\n==================================",
                "Secondary License means the GNU General Public License, Version 2.0.",
                "This Source Code Form is \"Incompatible With Secondary Licenses\", as\ndefined by the "
                "Mozilla Public License, v. 2.0."),
}


@pytest.mark.parametrize("text", NOTICES)
def test_notices(text):
    padded = f"A story.\n\n{text}\n\nThe story goes on."
    assert [licence for licence, _, _ in find_licences(padded)] == [NOTICES[text]]


@pytest.mark.parametrize("licence", WHOLE)
def test_whole_texts_are_one_licence(licence):
    text = "\n\n".join(WHOLE[licence])
    around = f"Some program.\n\n{text}\n\nReleased under the MIT License."
    (first, start, end), second = find_licences(around)
    assert (first, around[start:end].rstrip(".")) == (licence, text.rstrip("."))
    assert second[0] == "MIT"
    assert [x[0] for x in find_licences(text + "\n\n" + text)] == [licence] * 2


def test_title_without_its_text():
    title = WHOLE["GPL-3.0"][0]
    assert [x[0] for x in find_licences(title + "\n\nReleased under the MIT License.")] == ["GPL-3.0", "MIT"]


def test_long_texts_are_read_whole():
    text = "All rights reserved\n" * 20_000 + "In no event shall anyone " * 20_000 + "\n\nMIT License"
    found = find_licences(text + ".\n\nReleased under the MIT License.")
    assert len(found) == 20_001 and found[-1][0] == "MIT"
    assert {end - start for _, start, end in found[:-2]} == {len("All rights reserved")}
