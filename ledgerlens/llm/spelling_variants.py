"""Groups spelling variants of words: each word that differs by one letter from a far commoner one.

Two words with one letter inserted, deleted or replaced differ by at most two in their letters,
whatever the order: as binary vectors over (letter, how often it has come up), their Hamming distance is
at most two. Letters are dealt into parts. At most two parts can differ, so the words agree in all the
other parts for at least one choice of two to leave out. Each choice gives a signature, and words meet
when a signature is equal. They also agree in their first or their last half, which keeps words apart
that only share their letters. An edit distance then decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import written

LEAST_LETTERS, LEAST_COUNT = 7, 2
#: How much commoner than a variant its form must be.
COMMONER = 10

#: Latin letters, the common ones first, dealt into parts of about equal weight.
_LETTERS = "etaoinshrdlcumwfgypbvkjxqz" + "".join(map(chr, range(0xC0, 0x100)))
PARTS = [_LETTERS[i::4] for i in range(4)]

_TO_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.translate(text, *_TO_LOWER)


def words_in(df: DataFrame, text: str = "text", least: int = LEAST_LETTERS) -> DataFrame:
    """``df`` with a row for each word of ``least`` letters or more in ``text``, in the column ``word``.

    Words are runs of Latin letters, with A-Z in lower case; null and empty texts have none. An
    existing column ``word`` is replaced.
    """
    pattern = F.lit(f"[a-z\\u00C0-\\u00FF]{{{least},}}+")
    rest = [c for c in df.columns if c.lower() != "word"]
    return df.select(*rest, F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), pattern, F.lit(0))).alias("word"))


def signatures(word: Column) -> Column:
    """Keys of a word: words with an edit distance of one have at least one key in common."""
    latin = F.regexp_replace(word, "[^a-z\\u00C0-\\u00FF]", "")  # others would be in no part
    letters = [F.array_join(F.array_sort(F.split(F.translate(latin, a + b, ""), "")), "") for a, b in combinations(PARTS, 2)]
    # The half's length follows from the shorter of the two words: this one, or one with a letter less.
    sizes = [F.floor(size / 2).cast("int") for size in (F.length(word), F.length(word) - 1)]
    halves = [half for size in sizes for half in (F.concat(F.lit("<"), F.left(word, size)), F.concat(F.lit(">"), F.right(word, size)))]
    return F.array_distinct(F.array(*(F.xxhash64(F.lit(i), rest, half) for i, rest in enumerate(letters) for half in halves)))


def near_words(counted: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all words of ``counted`` (``word`` and its count ``n``) that
    differ by one inserted, deleted or replaced letter."""
    keyed = counted.select("word", "n", F.explode(signatures(F.col("word"))).alias("key"))
    other = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    close = (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1)
    # Each word has many keys, so this side is far larger than the table that Spark would judge it by.
    pairs = keyed.join(other.hint("merge"), "key").where(close).select("word", "n", "near", "near_n").distinct()
    return pairs.select("word", "near", "near_n").union(pairs.select("near", "word", "n"))


def follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of ``forms`` (``word`` to ``form``) that starts at each word.

    Every step looks twice as far ahead. A form is far commoner than its variant, so chains are short.
    """
    reached = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        reached = written(reached.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")), "roots")
        if reached.where("on").isEmpty():
            return reached.select("word", "root")
        reached = reached.drop("on")


def group_variants(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, commoner: int = COMMONER) -> DataFrame:
    """Spelling variants among ``words``, which has a row in the column ``word`` for each occurrence.

    Returns each distinct word of ``least_letters`` or more that occurs ``least_count`` times or more, with

    - ``n``: its occurrences, and ``n_near``: the number of words that differ from it by one letter,
    - ``form``: the commonest of those (of equals the first in code-point order) if it occurs ``commoner``
      times as often, with its count ``form_n``; else null,
    - ``root``: where following forms ends; the word itself if it has no form.

    Null words are left out. An empty table gives an empty one.
    """
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    counted = written(counted.where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    far_commoner = -F.col("best.less") >= commoner * F.col("n")
    judged = counted.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(far_commoner, F.col("best.form")).alias("form"),
        F.when(far_commoner, -F.col("best.less")).alias("form_n"),
    )
    judged = written(judged, "variants")
    roots = follow(judged.where("form is not null"))
    return judged.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
