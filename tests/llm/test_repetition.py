"""Quality measures against brute force.  All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from holdwise.llm import repetition
from holdwise.llm.repetition import Limits

ODD = ["é a b\r\n\n é a b\n é a b\n", "\n\n", "a\na\na", None, "", "a " * 33, " \t", "# | <b>\n# | <b>", "a a\x00a a"]


def plain_measures(text: str | None, least: int) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    repeated = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    covered, longest = set(), 0
    for a in range(len(words)):
        for b in range(len(words)):
            n = 0
            while a != b and max(a, b) + n < len(words) and words[a + n] == words[b + n]:
                n += 1
            if n >= least:
                covered.update(range(a, a + n))
                longest = max(longest, n)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            sum(len(words[k]) for k in covered), longest)


def test_measures_equal_brute_force(spark):
    some = random.Random(3)
    texts = ODD + [" ".join(some.choices("abcd", k=some.randint(0, 60))) for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "measures long, text string")
    for row in repetition.judge(docs, Limits(passage_words=4)).collect():
        text, found = row["document"]["text"], row["measures"]
        assert tuple(found)[:7] == plain_measures(text, 4)
        stretches = [text[s["start"]:s["start"] + s["length"]] for s in found["repeats"]]
        assert len("".join("".join(stretches).split())) == found["repeated_chars"]
    assert repetition.judge(docs.limit(0)).count() == 0


@pytest.mark.parametrize("text, failed, kept", [
    (" ".join(f"w{k}" for k in range(100)), False, True),
    ("too short a text", True, False),
    ("the same line again and again\n" * 10, True, False),
    # A passage of 60 words occurs twice in 700.
    (" ".join([f"w{k}" for k in range(320)] + [f"w{k}" for k in range(60)] + [f"v{k}" for k in range(320)]), False, False),
    (None, True, False),
])
def test_verdicts(spark, text, failed, kept):
    row = repetition.judge(spark.createDataFrame([(text,)], "text string")).first()
    assert (row["base_failed"], row["kept"]) == (failed, kept)


def test_one_repeated_word_and_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "a " * 300_000), (2, " ".join(map(str, range(300_000))))], "doc_id long, text string")
    found = {r["document"]["doc_id"]: r["measures"] for r in repetition.judge(docs).collect()}
    assert found[1]["longest_repeat"] == 299_999 and found[1]["repeated_chars"] == 300_000 and found[2]["longest_repeat"] == 0
