"""Tests for line deduplication using injected duplicates and a reference implementation."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

from pyspark.sql.functions import array_repeat, lit, size

from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    lines,
    prose,
)
from tests.support.rows import collect_rows
from vouchline.llm import line_dedup
from vouchline.llm.line_dedup import remove_repeated_chunks
from vouchline.session import changed_settings
from vouchline.sources.scratch import materialize

SHARED_PASSAGE = lines("shared", 40)
ROWS = [
    *((n, "\n".join(lines(n, n) + SHARED_PASSAGE + lines(-n, 3))) for n in range(1, 7)),
    *((n, "\n".join(lines("copied", 9)) + "\n") for n in (10, 11, 11, 12)),
    (13, "\n".join(lines("twice over", 20) * 2)),
    (14, "\n".join([*lines(14, 4), SHARED_PASSAGE[0], *lines(-14, 4)])),
    (15, "\n".join(lines("long", 20_000))),
    (16, "\n\n\n\n"),
    (17, "\n\n\n\n"),
    (18, "one\ntwo"),
    (18, "three\nfour"),
    (None, "three\nfour"),
    *EDGE_CASE_ROWS,
]


def split(text: str) -> list[str]:
    parts = []
    for line in text.split("\n"):
        if line.strip() or not parts:
            parts.append(line)
        else:
            parts[-1] += f"\n{line}"
    return parts


def bare(part: str) -> str:
    return part.partition("\n")[0].rstrip("\r")


def reference_line_dedup(rows: list[tuple]) -> list[tuple]:
    """Remove previously seen pairs of consecutive lines and previously seen lines over 50 words."""
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is not None, row[0])):
        parts, duplicate_indices = split(row[1] or ""), set()
        for i, (first, second) in enumerate(pairwise(parts)):
            if first.strip() and (first, bare(second)) in seen:
                duplicate_indices |= {i, i + 1}
            seen.add((first, bare(second)))
        for i, line in enumerate(map(bare, parts)):
            if len(line.split()) > 50 and line in seen:
                duplicate_indices.add(i)
            seen.add(line)
        retained_parts = [
            part for i, part in enumerate(parts) if i not in duplicate_indices
        ]
        results[row] = row[1] and "\n".join(retained_parts)
    return [(row[0], results[row]) for row in rows]


def run_line_dedup(spark, rows) -> list[tuple]:
    return collect_rows(
        remove_repeated_chunks(documents(spark, rows)), "doc_id", "text"
    )


def test_keeps_only_first_occurrence_of_chunk(spark, written_plans):
    result = materialize(remove_repeated_chunks(documents(spark, ROWS)))
    actual = collect_rows(result, "doc_id", "text")
    assert sorted(actual, key=repr) == sorted(reference_line_dedup(ROWS), key=repr)
    before, after = dict(ROWS), dict(actual)
    assert [n for n in range(1, 18) if before.get(n) != after.get(n)] == [
        2,
        3,
        4,
        5,
        6,
        11,
        12,
        13,
    ]
    assert_extra_columns_preserved(result)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(written_plans)
    )


def test_removes_entire_multiline_passage_at_any_length_and_offset(spark):
    rows, expected = [], []
    for separator in ("\n", "\r\n", "\n \n"):
        for length in (1, 2, 3, 5, 8, 40):
            for offset in range(4):
                unique_lines = lines(len(rows), 5)
                text = separator.join(
                    unique_lines[:offset]
                    + lines((separator, length), length)
                    + unique_lines[offset:]
                )
                expected.append(
                    (
                        len(rows),
                        separator.join(unique_lines) if offset and length > 1 else text,
                    )
                )
                rows.append((len(rows), text))
    assert run_line_dedup(spark, rows) == expected


def test_removes_shared_passage_from_duplicated_documents(spark):
    rows, expected = [], []
    for length in range(2, 6):
        for group in range(4):
            group_lines = lines((length, group), 6)
            text = "\n".join(
                group_lines[:3] + lines(("passage", length), length) + group_lines[3:]
            )
            for expected_text in ("\n".join(group_lines) if group else text, "", ""):
                expected.append((len(rows), expected_text))
                rows.append((len(rows), text))
    assert run_line_dedup(spark, rows) == expected


def test_removes_passage_with_equally_frequent_neighbours(spark):
    rows = [(1, "b\nc"), (2, "a\nb\nc\nd"), (3, "a\nb"), (4, "c\nd")]
    assert run_line_dedup(spark, rows) == [rows[0], (2, "a\nd"), (3, ""), (4, "")]


def test_removes_passage_regardless_of_trailing_line_ending(spark):
    rows = [(1, "a\r\nb"), (2, "a\r\nb\r\nc"), (3, "a\r\nb\n\nd")]
    assert run_line_dedup(spark, rows) == [rows[0], (2, "c"), (3, "d")]


def test_removes_single_duplicate_line_over_fifty_words(spark):
    long_line = prose("long line", 51)
    short_line = prose("short line", 50)
    cases = [
        (f"a\n{long_line}\nb\n{short_line}", f"a\n{long_line}\nb\n{short_line}"),
        (f"c\n{long_line}\n\nd\n{short_line}\ne", f"c\nd\n{short_line}\ne"),
        (f"{long_line}\r\nf\r\n{long_line}\r\ng", "f\r\ng"),
        (long_line, ""),
        (long_line.upper(), long_line.upper()),
    ]
    inputs, expected = zip(*cases)
    assert run_line_dedup(spark, [*enumerate(inputs)]) == [*enumerate(expected)]


def test_matches_reference_on_random_long_and_short_lines(spark):
    rng = Random(0)
    pool = [*(prose(n, 40 + n) for n in range(20)), "", " "]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randrange(12)))) for n in range(200)]
    assert run_line_dedup(spark, rows) == reference_line_dedup(rows) != rows


def test_deduplicates_inner_chunks_of_partially_overlapping_passages(spark):
    rows = [(n, "\n".join(SHARED_PASSAGE[n : n + 30])) for n in range(11)]
    line_counts = Counter(
        line for _, text in run_line_dedup(spark, rows) for line in text.splitlines()
    )
    assert set(line_counts) == set(SHARED_PASSAGE)
    assert {line_counts[line] for line in SHARED_PASSAGE[15:25]} == {1}


def test_matches_reference_on_random_low_cardinality_lines(spark):
    rng = Random(0)
    pool = [*lines("pool", 24), "", " "]
    rows = [(n, "\n".join(rng.choices(pool, k=rng.randrange(12)))) for n in range(300)]
    assert run_line_dedup(spark, rows) == reference_line_dedup(rows) != rows


def test_shuffles_corpus_only_once(spark, capsys):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result = remove_repeated_chunks(materialize(documents(spark, ROWS[:9])))
        result.collect()
    result.explain("formatted")
    plan = capsys.readouterr().out
    executed_exchanges = re.findall(
        r" Exchange \((\d+)\)", plan.partition("Initial Plan")[0]
    )
    corpus_exchanges = re.findall(r"\((\d+)\) Exchange\nInput.*\brow#", plan)
    assert len(set(executed_exchanges) & set(corpus_exchanges)) == 1


def test_hash_collisions_do_not_remove_distinct_lines(spark, monkeypatch):
    def constant_hashes(parts):
        return array_repeat(lit(0), size(parts) - 1)

    monkeypatch.setattr(line_dedup, "_rolling_hashes", constant_hashes)
    rows = [(1, "a\nb"), (2, "A\nb"), (3, "a\nb "), (4, "a\nb")]
    assert run_line_dedup(spark, rows) == [*rows[:3], (4, "")]


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()
