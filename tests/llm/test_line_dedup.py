"""Shared-line removal against a plain loop over small invented documents."""

import duckdb
import pytest

from helpers import assert_same, data_dir
from kestrel.llm import line_dedup

NOTICE = "All rights reserved by the publisher"
#: Invented documents: a shared notice in several spellings, repeated rows, no id, odd line ends.
ROWS = [
    (1, f"Title one\n{NOTICE}\nbody of the first text here\n"),
    (2, f"  {NOTICE.upper()}\t\nanother body of a text here\n\n"),
    (3, f"{NOTICE}\n{NOTICE}"),
    (4, f"{NOTICE} \nshort"),
    (5, f"short\nshort\n{NOTICE}\r\n{NOTICE}"),
    (5, f"short\nshort\n{NOTICE}\r\n{NOTICE}"),
    (6, "short\nÉtude des lignes partagées"), (7, "étude des lignes partagées"),
    (8, "ÉTUDE DES LIGNES PARTAGéES"), (9, "Étude des lignes partagées"),
    (None, f"{NOTICE}\nbody of the first text here"), (10, None), (11, ""), (12, "\n"),
    (13, "a long line that two documents hold"), (13, "a long line that two documents hold\n"),
    (14, "a long line that two documents hold"), (15, "x" * 50_000),
]


def _key(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def _expected(rows, min_length=20, min_docs=3):
    holders: dict[str, set] = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(_key(line)) >= min_length:
                holders.setdefault(_key(line), set()).add(i)
    keeper = {k: max((i for i in ids if i is not None), default=None)
              for k, ids in holders.items() if len(ids) >= min_docs}
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        rest = [x for x in lines if keeper.get(_key(x), i) == i]
        out.append((i, "\n".join(rest), len(lines), len(lines) - len(rest)))
    return out


def _sorted(rows):
    return sorted(rows, key=str)


def test_shared_lines_go_from_all_documents_but_one(spark):
    docs = spark.createDataFrame([(i, t, 7, 8) for i, t in ROWS], "doc_id long, text string, n_lines int, at int")
    got = line_dedup.drop_shared_lines(docs)
    assert got.columns == ["doc_id", "at", "text", "n_lines", "n_dropped"]
    assert _sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got.collect()) == _sorted(_expected(ROWS))


@pytest.mark.parametrize("min_length,min_docs", [(1, 2), (5, 4)])
def test_thresholds(spark, min_length, min_docs):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    got = line_dedup.drop_shared_lines(docs, min_length, min_docs).collect()
    assert _sorted(tuple(r) for r in got) == _sorted(_expected(ROWS, min_length, min_docs))


def test_no_documents(spark):
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_table_equals_sql(spark, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS FROM read_parquet('{data_dir(folder)}/documents.parquet')")
    assert_same(line_dedup.deduplicated_lines(spark, data_dir(folder)), con, line_dedup.DEDUPLICATED_LINES_SQL)
