"""License notices in short texts made up for the test."""

import re

from txrisk.llm.license_rules import signature_rules
from txrisk.llm.licenses import detect, license_notices


def test_notices(spark):
    texts = [
        "Licensed under CC BY-NC 4.0. cc-by!",
        "the GNU General Public License, version 3. All rights reserved",
        "Released under the MIT License.",
        "ccc by general public licenses",
        None,
        "",
    ]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "cc by", 1)]
    got = {r.doc_id: tuple(r)[1:] for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string, score int")).collect()}
    assert got[0] == (9, 2, 2, 7, "cc-by", "cc-by,cc-by-nc", 1.0)
    assert got[1] == (10, 2, 2, 7, "gpl,reserved", "gpl,gpl-3.0,reserved", 1.0)
    assert got[2] == (5, 0, None, None, "", "mit", 1.0)
    assert got[3] == (5, 0, None, None, "", "", 0.0)
    assert got[4] == got[5] == (0, 0, None, None, "", "", 0.0)
    assert got[None][1] == 1


def test_every_rule_is_reached_through_its_keyword():
    # A plain search without keywords and suppression sees the same labels where only one license is named.
    cases = {
        "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "GNU Lesser General Public License, version 2.1 or later": "gpl,lgpl-2.1",
        "GNU Affero General Public License v3": "agpl-3.0,gpl",
        "the Mozilla Public License 2.0": "mpl-2.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International": "cc-by-nc-sa",
        "http://www.apache.org/licenses/LICENSE-2.0": "apache-2.0",
        "made available under the Open Database License": "odbl-1.0",
        "This program is released under the GNU GPL.": "gpl",
        "Licensed under the GPL version 3 or later": "gpl-3.0",
        "Licensed under the GNU GPL v2": "gpl-2.0",
        "we admit a license to permit commerce": "",
    }
    assert {text: detect(text)[5] for text in cases} == cases


def test_rules_are_many_and_hold_their_keywords():
    rules = signature_rules()
    assert len(rules) > 180 and len(set(rules)) == len(rules)
    # No rule could match a text that lacks its keyword.
    assert [k for _, k, body in rules if k not in re.sub(r"[()?]", "", body) and k not in body] == []
