"""Test that license detection tolerates reformatting and that pruning drops no matches."""

import random
import textwrap
import tracemalloc
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from hourlake.llm.license_templates import TEMPLATES, Template, read_templates
from hourlake.llm.licenses import THRESHOLD, _Matcher, license_scan_query, scan_licenses
from hourlake.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, make_text


def test_identifies_each_template_inside_block_comment(spark):
    def format_as_comment(text):
        return textwrap.indent(
            textwrap.fill(text.upper(), 50, break_long_words=False), " * "
        )

    texts = [
        f"İ {make_text(1, 30)}\n{format_as_comment(t.text)}\n{make_text(2, 30)}"
        for t in TEMPLATES
    ]
    for row in scan_licenses(documents(spark, list(enumerate(texts)))).collect():
        (match,) = row.matches
        assert (match.license, match.dice) == (TEMPLATES[row.doc_id].license, 1)
        expected_text = format_as_comment(TEMPLATES[row.doc_id].text).strip(" */.")
        assert texts[row.doc_id][match.start : match.end] == expected_text


def test_detects_edited_and_repeated_licenses_but_ignores_mentions(spark):
    mit_text = next(text for name, text in TEMPLATES if name == "MIT")
    texts = [
        mit_text.replace("the authors or copyright", "Example Ltd or its share"),
        "All rights reserved. Released under the MIT Licence. All rights reserved.",
        "The MIT License is short, and all the rights are not reserved.",
    ]
    rows = (
        scan_licenses(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.matches) for row in rows] == [1, 3, 0]
    all_rights_reserved = "LicenseRef-All-Rights-Reserved"
    assert [row.licenses for row in rows] == [["MIT"], [all_rights_reserved, "MIT"], []]
    assert 0.9 < rows[0].matches[0].dice < 1


@pytest.mark.parametrize("threshold", [0.6, 0.85])
def test_scan_matches_brute_force(spark, threshold):
    rng = random.Random(3)
    templates = [
        Template(f"L{n}", make_text(n, 3 + 2 * n, vocabulary=6)) for n in range(6)
    ]
    texts = [make_text(100 + n, rng.randrange(30), vocabulary=6) for n in range(150)]

    def find_candidate_matches(words):
        for name, text in templates:
            template_bigrams = set(pairwise(text.split()))
            for start, end in combinations(range(len(words) + 1), 2):
                bigrams = list(pairwise(words[start:end]))
                if (
                    bigrams
                    and {bigrams[0], bigrams[-1]} <= template_bigrams
                    and end - start <= 2 * len(text.split())
                ):
                    overlap = len(template_bigrams & set(bigrams))
                    total_size = len(template_bigrams) + len(set(bigrams))
                    if 2 * overlap / total_size >= threshold:
                        yield total_size - 3 * overlap, start, name, -end, 2 * overlap / total_size

    rows = scan_licenses(
        documents(spark, list(enumerate(texts))), templates, threshold
    ).collect()
    assert 10 < sum(bool(row.matches) for row in rows) < len(rows)
    for row in rows:
        expected_by_start, covered_positions = {}, set()
        for _, start, name, negated_end, dice in sorted(
            find_candidate_matches(texts[row.doc_id].split())
        ):
            if covered_positions.isdisjoint(range(start, -negated_end)):
                expected_by_start[start] = (name, dice)
                covered_positions.update(range(start, -negated_end))
        actual = [(match.license, match.dice) for match in row.matches]
        assert actual == [
            expected_by_start[start] for start in sorted(expected_by_start)
        ]


def test_peak_memory_is_bounded_for_repeated_licenses():
    mit_text = next(text for name, text in TEMPLATES if name == "MIT")
    notices = pa.array([f"Copyright Example Ltd\n\n{mit_text}\n\n" * 40])
    matcher = _Matcher(TEMPLATES, THRESHOLD)
    tracemalloc.start()
    try:
        (matches,) = matcher.match_all(notices).to_pylist()
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [(match["license"], match["dice"]) for match in matches] == [("MIT", 1)] * 40
    assert peak_bytes < 200 * notices.nbytes


def test_reads_and_matches_long_templates_from_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_templates(tmp_path)
    base_text = make_text("terms", 4000)
    extra_text = make_text("added", 300)
    (tmp_path / "Long-1.0.txt").write_text(base_text)
    (tmp_path / "Long-1.1.txt").write_text(f"{base_text} {extra_text}")
    texts = [
        f"{make_text(1, 50)} {base_text}",
        f"{base_text}\n{extra_text}",
        base_text[:9000],
    ]
    result_df = scan_licenses(
        documents(spark, list(enumerate(texts))), read_templates(tmp_path)
    )
    licenses = [row.licenses for row in result_df.orderBy("doc_id").collect()]
    assert licenses == [["Long-1.0"], ["Long-1.1"], []]


def test_edge_case_rows_have_no_license_matches(spark):
    result_df = scan_licenses(
        documents(spark, make_edge_case_rows()), [*TEMPLATES, Template("short", "x")]
    )
    assert_same_rows(
        result_df.collect(), [(row[0], [], []) for row in make_edge_case_rows()]
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_query_detects_mit_notices_in_sample_data(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    for row in license_scan_query(spark, sample_dir).join(docs_df, "doc_id").collect():
        assert ("MIT" in row.licenses) == ("Released under the MIT License" in row.text)
