"""Small made-up documents with every odd case that the operators must handle."""

import random

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper larch maple oak pine rowan spruce".split()


def text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", ",", "s", str(rng.randint(0, 99))]) for _ in range(words))


def odd_texts() -> list[str | None]:
    long = text(1, 60)
    near = long.split(" ")
    near[30] = "changed"
    return [None, "", "   \n ", "one", "Two words", long, long, " ".join(near), long.upper(), text(2, 60),
            text(3, 20_000), "x" * 5000, "日本語 テキスト\n\n\nnaïve  café é", "a\x1cb\tc \n", "<|endoftext|> isn't it's a<|startoftext|>b", "12 345,6"]


def documents(spark, texts=None):
    """The texts as a table whose other columns have names that operators use themselves."""
    texts = odd_texts() if texts is None else texts
    rows = [(i, t, "x", f"site{i % 3}", -1, 7, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int, ids string")
