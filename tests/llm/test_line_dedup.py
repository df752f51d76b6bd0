import random

import duckdb
import pyarrow as pa
import pytest

from quotemill.llm import queries
from quotemill.llm.documents import read_table
from quotemill.llm.line_dedup import drop_duplicate_lines, find_duplicate_lines
from tests.llm.corpora import index_by_doc_id, documents, with_conflicting_columns

ALL_PAIRS_SQL = """
SELECT later.doc_id, later.line_no, first.doc_id, first.line_no,
    levenshtein(later.line, first.line) AS distance
FROM lines later JOIN lines first ON (first.doc_id, first.line_no) < (later.doc_id, later.line_no)
WHERE distance <= $max_edits
QUALIFY 1 = row_number() OVER (
    PARTITION BY later.doc_id, later.line_no ORDER BY distance > 0, first.doc_id, first.line_no)
ORDER BY ALL
"""


def brute_force_line_matches(rows, max_edits):
    # DuckDB measures edit distance in bytes, so replace the two multibyte test characters with ASCII.
    lines = [
        {
            "doc_id": doc_id,
            "line_no": line_no,
            "line": line.replace("é", "E").replace("🙂", "S"),
        }
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
        if line.strip()
    ]
    with duckdb.connect() as connection:
        connection.register("lines", pa.Table.from_pylist(lines))
        return connection.execute(ALL_PAIRS_SQL, {"max_edits": max_edits}).fetchall()


def within_one_edit(left, right):
    left, right = sorted((left, right), key=len)
    prefix_len = next(
        (i for i, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), len(left)
    )
    return left[prefix_len + (len(left) == len(right)) :] == right[prefix_len + 1 :]


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🙂"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abé🙂 ", k=rng.randint(0, 40))) for _ in range(60)
    ]
    rows = [
        (
            doc_id,
            "\n".join(
                apply_random_edits(rng, line, rng.randint(0, 3))
                for line in rng.sample(base_lines, 5)
            ),
        )
        for doc_id in rng.sample(range(-50, 50), 80)
    ]
    duplicates = find_duplicate_lines(documents(spark, rows), max_edits).collect()
    assert sorted(map(tuple, duplicates)) == brute_force_line_matches(rows, max_edits)


def test_handles_edge_case_rows_and_long_lines(spark):
    long_line = "a" * 40_000
    rows = [
        (1, "hello there\n\nhello there!\n \nlast one\n"),
        (2, "hallo there"),
        (2, "hallo there"),
        (3, None),
        (4, ""),
        (None, "last one"),
        (5, f"{long_line}\n{long_line}a\nb{long_line}bb"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "n_lines_removed", "line_no", "place", "_"
    )
    result = drop_duplicate_lines(docs)
    assert result.columns == docs.columns
    assert {
        i: (row.text, row.n_lines_removed) for i, row in index_by_doc_id(result).items()
    } == {
        1: ("hello there\n\n \nlast one\n", 1),
        2: ("", 1),
        3: (None, 0),
        4: ("", 0),
        5: (f"{long_line}\nb{long_line}bb", 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_job_keeps_first_occurrence_of_each_line(spark, data_root):
    data_dir, seen = str(data_root / "sf0.001"), []
    result = index_by_doc_id(queries.lines_deduplicated(spark, data_dir))
    for doc in sorted(read_table(spark, data_dir, "documents").collect()):
        expected_lines = []
        for line in doc.text.split("\n"):
            candidates = (other for other in seen if abs(len(other) - len(line)) <= 1)
            if not line.strip() or not any(
                within_one_edit(line, other) for other in candidates
            ):
                expected_lines.append(line)
            seen += [line] if line.strip() else []
        assert result[doc.doc_id].text == "\n".join(expected_lines)
