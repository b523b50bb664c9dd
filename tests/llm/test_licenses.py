"""License scanning tests. All source trees, copyright holders and notices are synthetic."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from stitchplan.llm.curation import licenses
from stitchplan.llm.curation.license_templates import RIGHTS_RESERVED, TEMPLATES
from stitchplan.llm.curation.licenses import scan_licenses
from tests.llm.support import generate_text, table, with_conflicting_columns

FILE_SCHEMA = "doc_id bigint, repo string, path string, text string"
NOTICES = dict(sorted(TEMPLATES, key=lambda template: len(template[1])))
WARRANTY = """; This program is distributed in the hope that it will be useful, but WITHOUT ANY
; WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR
; PURPOSE. See the GNU General Public License for more details."""
COPYRIGHT_LINE = "Copyright (c) 2021 Example Holder. All rights reserved."


def header(license_id: str, comment_prefix: str) -> str:
    lines = [
        COPYRIGHT_LINE,
        "",
        *textwrap.wrap(" ".join(NOTICES[license_id].split()), 70),
    ]
    return "".join(f"{comment_prefix} {line}\n" for line in lines)


FILE_LICENSE_CASES = {
    f"{header('Apache-2.0', '#')}import os\n": "Apache-2.0",
    f"/*\n{header('BSD-3-Clause', ' *')} */\nint x;": "BSD-3-Clause",
    f"{header('BSD-2-Clause', '//')}int x;": "BSD-2-Clause",
    header("GPL-2.0", "--"): "GPL-2.0",
    header("GPL-3.0", ";") + WARRANTY: "GPL-3.0",
    f"{header('GPL-2.0', ';')};\n{WARRANTY}": "GPL-2.0",
    header("LGPL-3.0", "#").replace("\n", "\r\n"): "LGPL-3.0",
    "// SPDX-License-Identifier: MPL-2.0\nlet x;": "MPL-2.0",
    "Licensed under the GNU GPLv2.": "GPL-2.0",
    f"{COPYRIGHT_LINE} Released under the MIT License.": "MIT",
    COPYRIGHT_LINE: RIGHTS_RESERVED,
    f"{generate_text(0, 60_000)}\nLicensed under CC BY-NC 4.0.\n{generate_text(1, 50)}": "CC-BY-NC-4.0",
    "# a comment\n" * 50_000
    + "/* " * 50_000
    + "\nLicensed under CC BY 4.0.": "CC-BY-4.0",
    "The van was stopped near MIT, and the license had run out two years before.": None,
    "Licensed under the Homemade Sharing License.": None,
    "license": None,
    "": None,
    None: None,
}

# Maps (repo, path, text) to the expected (license, path of the file that declares it).
REPO_LICENSE_CASES = {
    ("a", "LICENSE", header("MIT", "")): ("MIT", "LICENSE"),
    ("a", "main.py", "x = 1"): ("MIT", "LICENSE"),
    ("a", "src/deep/er/license.py", None): ("MIT", "LICENSE"),
    ("a", "src/own.py", header("ISC", "#")): ("ISC", "src/own.py"),
    ("a", "lib/COPYING.txt", header("GPL-3.0", "")): ("GPL-3.0", "lib/COPYING.txt"),
    ("a", "./lib//sub/x.c", ""): ("GPL-3.0", "lib/COPYING.txt"),
    ("a", "library/x.c", ""): ("MIT", "LICENSE"),
    ("a", "odd/licence.md", "Ask first."): ("NOASSERTION", "odd/licence.md"),
    ("a", "odd/x.c", ""): ("NOASSERTION", "odd/licence.md"),
    ("a", "two/LICENSE-A", header("Apache-2.0", "")): ("Apache-2.0", "two/LICENSE-A"),
    ("a", "two/LICENSE-B", header("MIT", "")): ("MIT", "two/LICENSE-B"),
    ("a", "two/x.c", ""): ("Apache-2.0 AND MIT", "two/LICENSE-A"),
    ("a", None, ""): (None, None),
    ("b", "main.py", ""): (None, None),
    (None, "UNLICENSE", NOTICES["Unlicense"]): ("Unlicense", "UNLICENSE"),
    (None, "src/x.c", ""): ("Unlicense", "UNLICENSE"),
}


def test_detects_notices_at_any_position_and_ignores_incidental_mentions(spark):
    rows = [
        (doc_id, "a", f"{doc_id}.txt", text)
        for doc_id, text in enumerate(FILE_LICENSE_CASES)
    ]
    results = sorted(
        scan_licenses(
            with_conflicting_columns(table(spark, rows, FILE_SCHEMA))
        ).collect()
    )
    assert [row.license for row in results] == list(FILE_LICENSE_CASES.values())
    assert all(row.origin == ("own" if row.license else None) for row in results)


def test_files_inherit_from_nearest_license_file_without_python_udfs(
    spark, monkeypatch
):
    plans, original_staged = [], licenses.staged

    def capture_plan_and_stage(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_staged(df)

    monkeypatch.setattr(licenses, "staged", capture_plan_and_stage)
    files_df = original_staged(
        table(spark, [(None, *file) for file in REPO_LICENSE_CASES] * 2, FILE_SCHEMA)
    )
    results = capture_plan_and_stage(scan_licenses(files_df)).collect()
    assert Counter(
        (r.repo, r.path, r.license, r.license_path) for r in results
    ) == Counter(
        [
            (repo, path, *expected)
            for (repo, path, _), expected in REPO_LICENSE_CASES.items()
        ]
        * 2
    )
    assert all(
        (row.origin == "own") == (row.path == row.license_path)
        for row in results
        if row.path
    )
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_similarity_matches_tfidf_cosine_and_ties_break_by_name(spark):
    templates = [("Z", "red red green"), ("X", "red red green"), ("Y", "green blue")]

    def count_terms(text: str) -> Counter:
        return Counter([*text.split(), *pairwise(text.split())])

    def compute_tfidf(text: str) -> dict:
        doc_freq = Counter(
            term
            for _, template_text in templates
            for term in count_terms(template_text)
        )
        return {
            term: (1 + math.log(count)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }

    text = "copyright red red red green blue"
    text_vector = compute_tfidf(text)
    template_vector = compute_tfidf("red red green")
    dot_product = sum(
        text_vector[term] * template_vector[term] for term in template_vector
    )
    (row,) = scan_licenses(
        table(spark, [(1, "a", "x", text)], FILE_SCHEMA), templates, 0.1
    ).collect()
    assert row.license == "X"
    assert row.similarity * math.hypot(*text_vector.values()) * math.hypot(
        *template_vector.values()
    ) == pytest.approx(dot_product)
