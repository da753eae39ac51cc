"""Fill-in-the-middle on small made-up texts: cuts, forms and exact round trips."""

import hashlib
import re

import pytest

from prepaidlens.llm import fill_in_middle as fim

TEXTS = [None, "", "a", "two words", "naïve café — 🙂🙂 \U0001F468‍\U0001F469", "line\r\nbreaks\n\n\t end ", "has <S> inside",
         "<", "P>x<P", "abc" * 5, " ", "x" * 300_000 + " end", "é1 " * 200_000]


def make(spark, rows):
    return spark.createDataFrame([(i, t, "f", 1) for i, t in rows], "doc_id long, text string, form string, n int")


@pytest.fixture(scope="module")
def rows(spark):
    cases = [*enumerate(TEXTS * 6), *[(500, "repeated row")] * 2, (None, "no id at all")]
    return dict(cases), fim.fill_in_middle(make(spark, cases)).collect()


def test_outputs_hold_the_three_parts_in_order(rows):
    cases, found = rows
    assert len(found) == len(cases) + 1 and {r.form for r in found} == {"plain", "psm", "spm"}
    for r in found:
        text = cases[r.doc_id] or ""
        starts = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        assert r.n == len(starts)
        assert r.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest()
        if r.form == "plain":
            assert r.output == text and r.prefix_chars is None and r.middle_chars is None
            continue
        first, second = r.prefix_chars, r.prefix_chars + r.middle_chars
        assert {first, second} <= {*starts, len(text)}
        prefix, middle, suffix = text[:first], text[first:second], text[second:]
        assert r.output == {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
                            "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[r.form]


def test_texts_with_markers_and_empty_texts_stay_plain(rows):
    assert {r.form for r in rows[1] if r.output in ("", "has <S> inside")} == {"plain"}


def test_restoring_written_outputs(spark):
    cases = list(enumerate(TEXTS[:11] * 5))
    restored = fim.restore_documents(fim.fill_in_middle(make(spark, cases), seed=9))
    assert {r.doc_id: r.text for r in restored.collect()} == {i: t or "" for i, t in cases}


def test_draws_depend_on_seed_and_id(spark):
    a, b = ({r.doc_id: r.output for r in fim.fill_in_middle(make(spark, [(i, "some made up words here") for i in range(40)]),
                                                           seed=s).collect()} for s in (1, 2))
    assert a != b and len(set(a.values())) > 5


def test_empty_table(spark):
    assert fim.fill_in_middle(make(spark, [])).collect() == []


def test_units_match_the_pattern():
    for text in TEXTS:
        want = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text or "")]
        assert fim.unit_starts(text or "").tolist() == want
