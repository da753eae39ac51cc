"""Surrogates for names, numbers and addresses. All people and numbers are made up."""

import re
import time

import pytest
from pyspark.sql import functions as F

from prepaidlens.llm import surrogates


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["text"] for r in surrogates.replace_entities(docs, key).orderBy("doc_id").collect()]


def luhn(digits):
    values = [int(d) for d in reversed(digits)]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(values)) % 10


def test_later_mentions_and_capitals_follow_the_name(spark):
    out = replaced(spark, ["Mr John Smith called. Later Smith said JOHN would pay. The Smithy is shut.", "Mr SMITH", "Mrs Smith",
                           "Dr Anna Weber came; Weber left.", "Smith without a title"])
    given, last, again, shouted = re.fullmatch(
        r"Mr (\w+) (\w+) called\. Later (\w+) said (\w+) would pay\. The Smithy is shut\.", out[0]).groups()
    assert last == again != "Smith" and given.upper() == shouted != "JOHN"
    assert out[1] == f"Mr {last.upper()}" and out[2] == f"Mrs {last}"
    assert "Anna" not in out[3] and "Weber" not in out[3] and out[4] == "Smith without a title"


def test_card_numbers_stay_valid(spark):
    out = replaced(spark, ["4111 1111 1111 1111", "4111 1111 1111 1112", "5500-0000-0000-0004"])
    digits = [re.sub(r"\D", "", t) for t in out]
    assert luhn(digits[0]) == luhn(digits[2]) == 0 and digits[0] != "4111111111111111"
    assert [re.sub(r"\d", "0", t) for t in out] == ["0000 0000 0000 0000"] * 2 + ["0000-0000-0000-0000"]


def test_numbers_never_run_out(spark):
    who = spark.range(10).select(F.concat(F.lit("phone:1"), F.col("id").cast("string")).alias("who")).checkpoint()
    again = {r["who"]: r["attempt"] for r in surrogates.clashes(who, "k").collect()}
    news = spark.createDataFrame(list(again.items()), "who string, attempt int").select(
        surrogates.replacement(F.col("who"), "k", F.col("attempt")).alias("new"))
    assert len(again) == 10 and news.distinct().count() == 10


@pytest.mark.parametrize("unit", ["ACGT", "a.", "1", "Aa "])
def test_long_unbroken_texts_take_no_time(spark, unit):
    text = unit * (1_000_000 // len(unit))
    started = time.time()
    assert replaced(spark, [text, "jo@x.org"])[0] == text
    assert time.time() - started < 60


def test_a_key_is_required(spark):
    with pytest.raises(TypeError):
        surrogates.replace_entities(spark.createDataFrame([(1, "x")], "doc_id long, text string"))
