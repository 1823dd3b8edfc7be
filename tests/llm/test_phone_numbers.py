"""Phone numbers of several countries.  All numbers are made up for the tests."""

from __future__ import annotations

import re

from ashfall.llm.personal_data import pseudonymize


def test_numbers_of_several_countries(spark):
    numbers = ["+33 1 23 45 67 89", "06 12 34 56 78", "06.12.34.56.78", "0612345678", "+33 6 12 34 56 78", "+49 30 1234567",
               "030 1234567", "0171/1234567", "030 123 45 67", "+34 612 345 678", "612 345 678", "+12125550147",
               "212 555 0147", "212-555-0147", "+49 (0)30 1234567"]
    others = ["2014 2015 2016", "12 34 56 78 90 12", "612 345 678 901", "100 200 300", "v06.12.34.56.78.9", "1 000 000 000",
              "+5", "0.123456789", "3.14159265", "07/08/2014x", "612 345 678 and 5", None, ""]
    texts = [f"Tel. {n}, thanks." for n in numbers] + [f"call {n}" for n in numbers]
    df = spark.createDataFrame(list(enumerate([*texts, *others])), "doc_id int, text string").coalesce(1)
    found = [r["text"] for r in pseudonymize(df, "k").orderBy("doc_id").collect()]
    for before, after in zip(texts, found):
        assert after != before and re.sub("[0-9]", "#", after) == re.sub("[0-9]", "#", before)
    digits = [re.sub("[^0-9]", "", t) for t in found[:len(texts)]]
    assert digits[1] == digits[2] == digits[3] and digits[4][-8:] == digits[1][-8:]
    assert digits[11][-10:] == digits[12] == digits[13]
    changed = [(a, b) for a, b in zip(others, found[len(texts):]) if a != b]
    assert [a for a, _ in changed] == ["612 345 678 and 5"]
