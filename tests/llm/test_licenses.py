"""Tests for licence detection by canonical digest. The copyright holders are fictitious."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from runledger.llm import licenses, queries
from runledger.llm.license_texts import LICENSE_TEXTS
from tests.comparing import collect_dicts, collect_tuples
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

MIT = " ".join(LICENSE_TEXTS["MIT"].split())
BSD = LICENSE_TEXTS["BSD-3-Clause"]
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
FULL_LICENSE_CASES = [
    (MIT.upper(), "MIT"),
    (
        f"The MIT License (MIT)\r\n\r\nCopyright (c) 2031 Nobody Ltd\r\n\r\n{MIT}\r\n",
        "MIT",
    ),
    (textwrap.indent(textwrap.fill(MIT, 37), " * "), "MIT"),
    (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“"),
        "MIT",
    ),
    (
        f"# © 2031 Nobody\n# All rights reserved.\n{BSD.replace('HOLDER', 'OWNER')}",
        "BSD-3-Clause",
    ),
    (BSD.replace("1.", "*").replace("2.", "*").replace("3.", "(c)"), "BSD-3-Clause"),
    (LICENSE_TEXTS["Apache-2.0"].replace("http:", "https:"), "Apache-2.0"),
    (f"Copyright (c) 2031 Nobody Ltd. {MIT}", "MIT"),
    (
        f"MIT License Copyright (c) 2029-2031 N. O. Body <nobody@example.com> {MIT}",
        "MIT",
    ),
    (
        f"Copyright 2030 Nobody, Inc. and others. Copyright 2031 No Co. Ltd.\n{MIT}",
        "MIT",
    ),
    (f"Copyright The Nobody Authors\n\n{MIT}", "MIT"),
    (
        MIT.replace(" COPYRIGHT", "\nCOPYRIGHT").replace(" copyright", "\ncopyright"),
        "MIT",
    ),
    (f"Copyright 2031 Nobody. Not for sale.\n{MIT}", None),
    (MIT.replace("free of charge", "for a fee"), None),
    (f"{MIT} It shall be used for good.", None),
    *((text, name) for name, text in LICENSE_TEXTS.items()),
]


def compute_canonical_digest(text):
    """Compute the canonical digest of a text, assuming it contains no copyright notices."""
    text = re.sub(
        r"[.:;][\s#*/;-]*\s\(?(\d\d?|[a-z])[.)](?=\s)", "", text.lower(), flags=re.ASCII
    )
    for variant, spelling in licenses.EQUIVALENT_SPELLINGS.items():
        text = text.replace(variant, spelling)
    return hashlib.sha256("".join(filter(str.isalnum, text)).encode()).hexdigest()


def test_full_license_texts_match_regardless_of_formatting(spark):
    result = licenses.detect_licenses(
        make_documents_df(spark, enumerate(text for text, _ in FULL_LICENSE_CASES))
    )
    assert collect_tuples(result, "doc_id", "whole_text_license") == list(
        enumerate(name for _, name in FULL_LICENSE_CASES)
    )


def test_detects_notices_and_headers_inside_documents(spark):
    texts = [
        f"{generate_text(1, 100_000)}\n// SPDX-License-Identifier: MIT\nLicenced under CC BY-NC 4.0",
        f"{generate_text(2, 9)}\n\n{textwrap.indent(LICENSE_TEXTS['GPL-2.0'], '# ')}\n{generate_text(3, 9)}",
        f"{generate_text(4, 9)}\nAll rights reserved.",
        "This is not released under the MIT License.",
    ]
    result = licenses.detect_licenses(make_documents_df(spark, enumerate(texts)))
    assert collect_tuples(
        result, "doc_id", "whole_text_license", "licenses", "category"
    ) == [
        (0, None, ["CC-BY-NC-4.0", "MIT"], "non_commercial"),
        (1, None, ["GPL-2.0"], "copyleft"),
        (2, None, ["LicenseRef-All-Rights-Reserved"], "restricted"),
        (3, None, [], None),
    ]


def test_detects_notices_after_copyright_and_in_spdx_expressions(spark):
    notices = {
        "Copyright 2031 Nobody. Licensed under the MIT License.": ["MIT"],
        "Copyright 2031 Nobody. All rights reserved.": [
            "LicenseRef-All-Rights-Reserved"
        ],
        "© 2031 Nobody, all rights reserved. Released under the ISC License": ["ISC"],
        "SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "/* SPDX-License-Identifier: (LGPL-2.1+ WITH A-note) AND 0BSD */ MIT": [
            "0BSD",
            "LGPL-2.1",
        ],
    }
    result = licenses.detect_licenses(make_documents_df(spark, enumerate(notices)))
    assert collect_tuples(result, "doc_id", "licenses") == list(
        enumerate(notices.values())
    )


def test_digest_of_long_line_excludes_only_copyright_notice(spark):
    line = generate_text(6, 200_000)
    texts = [
        line,
        f"Copyright 2031 Nobody. {line}",
        f"Copyright 2031 {line}",
        f"© 2031 {line} x",
    ]
    result = licenses.detect_licenses(make_documents_df(spark, enumerate(texts)))
    expected = [compute_canonical_digest(line)] * 3 + [
        compute_canonical_digest(f"{line} x")
    ]
    assert collect_tuples(result, "doc_id", "digest") == list(enumerate(expected))


def test_detects_multi_paragraph_header_in_leading_comment(spark):
    def make_header(prefix, text):
        return textwrap.indent(
            f"Copyright 2031 Nobody\n{text}", prefix, lambda line: True
        )

    texts = [
        f"/*\n{make_header(' * ', LICENSE_TEXTS['MIT'])}\n */\nint main(void); /* entry */",
        f"#!/bin/sh\r\n{make_header('# ', BSD)}echo hello",
        f"<!--{LICENSE_TEXTS['ISC']}--><p>hello</p>",
        f"{make_header('// ', LICENSE_TEXTS['MIT'].replace('free of', 'at a'))}\nfn main() {{}}",
        "# note\n" * 100_000,
        f"/* never closed {generate_text(5, 100_000)}",
    ]
    result = licenses.detect_licenses(make_documents_df(spark, enumerate(texts)))
    expected = [["MIT"], ["BSD-3-Clause"], ["ISC"], [], [], []]
    assert collect_tuples(result, "doc_id", "licenses") == list(enumerate(expected))


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system ships no licence texts"
)
def test_long_licenses_match_with_and_without_appendix(spark):
    spdx_ids = {"Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "GPL-2": "GPL-2.0"}
    spdx_ids |= {"GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "MPL-2.0": "MPL-2.0"}
    spdx_ids |= {
        "Artistic": "Artistic-1.0-Perl",
        "GPL-1": "GPL-1.0",
        "LGPL-2": "LGPL-2.0",
    }
    spdx_ids |= {name: name for name in ("CC0-1.0", "GFDL-1.2", "GFDL-1.3", "MPL-1.1")}
    spdx_ids["LGPL-3"] = "LGPL-3.0"
    cases = []
    for filename, spdx_id in spdx_ids.items():
        text = (
            (SYSTEM_LICENSES_DIR / filename).read_text().replace("License", "Licence")
        )
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        cases += [
            (text.replace("\n", "\r\n"), spdx_id),
            (terms + end_marker, spdx_id),
            (f"{text} Not.", None),
        ]
    result = licenses.detect_licenses(
        make_documents_df(spark, enumerate(text for text, _ in cases))
    )
    assert collect_tuples(result, "doc_id", "whole_text_license") == list(
        enumerate(spdx_id for _, spdx_id in cases)
    )


def test_catalogue_digests_are_unique(spark):
    assert (
        licenses.default_catalogue(spark)
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_custom_catalogue_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    rows = [("LicenseRef-Tea", "permissive", "Do as you like, and bring tea.")]
    catalogue = licenses.build_catalogue(
        spark.createDataFrame(rows, ["license", "category", "text"])
    )
    result = licenses.detect_licenses(
        make_documents_df(spark, [(1, "DO as you like\n& bring tea"), (2, MIT)]),
        catalogue,
    )
    assert collect_tuples(result, "doc_id", "licenses") == [
        (1, ["LicenseRef-Tea"]),
        (2, []),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(None, MIT), (0, MIT), (0, MIT), *enumerate(EDGE_CASE_TEXTS, 1)]
    result = licenses.detect_licenses(
        corpus.with_conflicting_columns(make_documents_df(spark, rows))
    )
    unlicensed = [(doc_id, []) for doc_id, _ in rows[3:]]
    assert collect_tuples(result, "doc_id", "licenses") == [
        (None, ["MIT"]),
        (0, ["MIT"]),
        *unlicensed,
    ]
    assert licenses.detect_licenses(make_documents_df(spark, [])).isEmpty()


def test_query_detects_sample_notices_without_python_udfs(spark, data_dir):
    keywords = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public License",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "MIT License",
    }
    expected = [
        (
            doc_id,
            " ".join(
                name for name, keyword in keywords.items() if keyword in (text or "")
            ),
        )
        for doc_id, text in sorted(corpus.read_sample_texts(data_dir))
    ]
    result = queries.license_findings(spark, data_dir)
    assert collect_tuples(result, "doc_id", "licenses") == expected
    assert not any(
        operator in corpus.get_physical_plan(result)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )


def test_query_matches_per_line_digest_lookup(spark, data_dir):
    license_by_digest = dict(
        collect_tuples(licenses.default_catalogue(spark), "digest", "license")
    )
    findings = {
        row["doc_id"]: row
        for row in collect_dicts(queries.license_findings(spark, data_dir))
    }
    for doc_id, text in corpus.read_sample_texts(data_dir):
        expected = {
            license_by_digest.get(compute_canonical_digest(line))
            for line in (text or "").split("\n")
        } - {None}
        assert findings[doc_id]["licenses"] == " ".join(sorted(expected))
        assert (
            findings[doc_id]["digest"] == compute_canonical_digest(text or "")
            or "rights reserved" in text
        )
