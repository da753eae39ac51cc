"""Shared lines on small made-up texts, checked by a plain Python version."""

import string

from prepaidlens.llm.corpus import WHITE_SPACE
from prepaidlens.llm.line_dedup import drop_shared_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
MENU, FOOTER = "Home | News | About | Contact", "All rights reserved, 2014 édition"
# Columns whose names the operator uses itself.
SCHEMA = "doc_id long, text string, n_lines string, row string, positions int, key_1 string"


def make(spark, rows):
    return spark.createDataFrame([(i, t, "old", "r", 3, "k") for i, t in rows], SCHEMA)


def expected(rows):
    """Rows (doc_id, text, n_lines, n_dropped), each row counting as a document."""
    keys = [{k for line in (t or "").split("\n") if len(k := line.strip(WHITE_SPACE).translate(LOWER)) >= 20}
            for _, t in rows]
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            holders = [i for (i, _), k in zip(rows, keys) if line.strip(WHITE_SPACE).translate(LOWER) in k]
            ids = [i for i in holders if i is not None]
            if len(holders) < 3 or doc_id == (max(ids) if ids else None):
                kept.append(line)
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_equals_a_plain_version(spark):
    rows = [(1, None), (2, ""), (3, "\n"), (4, f"{MENU}\nfirst\n{FOOTER}"), (5, f"  {MENU.upper()}\t\nsecond\r\n{MENU}"),
            (6, f"{MENU}\n\n{MENU} \nthird\n{FOOTER}"), (7, f"{FOOTER}\nshort\nshort"), (8, "short\n" + "x" * 19),
            (9, "x" * 19 + "\nshort"), (10, "x" * 19), (11, f"{FOOTER.upper()}"), (4, f"{MENU}\nother text, same id"),
            (7, f"{FOOTER}\nshort\nshort"), (None, f"{MENU}\nno id"),
            (12, "\n".join([MENU, "a line of its own"] * 50_000))]
    kept = drop_shared_lines(make(spark, rows))
    assert kept.columns == SCHEMA.replace(" string", "").replace(" long", "").replace(" int", "").split(", ") + ["n_dropped"]
    found = kept.collect()
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found], key=repr) == expected(rows)
    assert {(r.row, r.positions, r.key_1) for r in found} == {("r", 3, "k")}


def test_lines_shared_by_rows_without_id_stay(spark):
    rows = [(None, f"{MENU}\n{i}") for i in range(4)]
    assert {r.n_dropped for r in drop_shared_lines(make(spark, rows)).collect()} == {0}


def test_empty_table(spark):
    assert drop_shared_lines(make(spark, [])).collect() == []


def test_common_and_rare_keys_are_found_alike(spark, monkeypatch):
    monkeypatch.setattr("prepaidlens.llm.line_dedup.MOST_COMMON_KEYS", 2)
    rows = [(i, "\n".join([MENU, f"shared by four documents {i % 5}", f"only in one document {i}"])) for i in range(20)]
    found = drop_shared_lines(make(spark, rows)).collect()
    assert sorted([(r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found], key=repr) == expected(rows)
