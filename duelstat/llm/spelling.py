"""Group the spelling variants of a corpus's words with an index of variable-length grams.

Every word is marked at both ends and cut into grams of three to five characters. A gram's list
holds the words of one length that have it at one place. The dictionary is pruned by these
frequencies: at each place, a word uses its shortest gram whose list is short, so grams grow
only where words are alike. One inserted, deleted or replaced character spoils the grams that
hold it and no others. A word therefore takes its rarest grams until no character lies in all
of them: a single edit then affects fewer grams than were taken, and every near word is in one
of their lists. The edit distance verifies what the merged lists return.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.llm.text import lower_ascii
from duelstat.runtime import stage_table

#: Letters of Western European languages; a word is a run of them that nothing extends.
WORD = r"[A-Za-zÀ-ÿ]+"
SHORTEST_GRAM, LONGEST_GRAM = 3, 5
#: A gram grows while its list is longer than this.
FREQUENT = 100


def words_in(documents: DataFrame) -> DataFrame:
    """(doc_id, word) for every word of every text, A-Z in lower case; none for NULL."""
    runs = F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(WORD), F.lit(0))
    return documents.select("doc_id", F.explode(runs).alias("word"))


def grams_of(words: DataFrame) -> DataFrame:
    """(word, length, start, end, gram) for every place and gram length; ``gram`` is a hash of its text.

    Equal hashes of different grams only add candidates.
    """
    letters = F.split(F.concat(F.lit("\x01"), "word", F.lit("\x02")), "")
    marked = words.select("word", letters.alias("letters"), (F.length("word") + 2).alias("length"))

    def at(start: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(SHORTEST_GRAM), F.least(F.lit(LONGEST_GRAM), F.col("length") - start + 1)),
            lambda size: F.struct(start.alias("start"), (start + size).alias("end"),
                                  F.xxhash64(F.concat_ws("", F.slice("letters", start, size))).alias("gram")))

    places = F.sequence(F.lit(1), F.col("length") - SHORTEST_GRAM + 1)
    return marked.select("word", "length", F.inline(F.flatten(F.transform(places, at))))


def rarest_until_safe(grams: Column) -> Column:
    """The first of ``grams``, sorted by frequency, up to the one that leaves no character common to all."""
    start = F.struct(F.lit(0).alias("low"), F.lit(2 ** 31 - 1).alias("high"), F.lit(0).alias("taken"))

    def take(state: Column, gram: Column) -> Column:
        narrowed = F.struct(F.greatest(state["low"], gram["start"]).alias("low"),
                            F.least(state["high"], gram["end"]).alias("high"), (state["taken"] + 1).alias("taken"))
        return F.when(state["low"] < state["high"], narrowed).otherwise(state)

    return F.slice(grams, F.lit(1), F.aggregate(grams, start, take, lambda state: state["taken"]))


def signatures(grams: DataFrame) -> DataFrame:
    """(word, length, start, gram): the grams whose lists hold every near word of ``word``."""
    place = ["length", "start", "gram"]
    lists = grams.groupBy(*place).agg(F.count(F.lit(1)).alias("n"))
    sized = grams.join(lists, place).repartition("word")  # so both groupings below find their rows together
    # Longer grams have shorter lists, so the shortest gram with a short list is the longest list that is short.
    short = F.min(F.when(F.col("n") <= FREQUENT, F.struct("end", "n", "start", "gram")))
    usual = F.max(F.struct("end", "n", "start", "gram"))
    chosen = sized.groupBy("word", "length", "start").agg(F.coalesce(short, usual).alias("use")).select("word", "length", "use.*")
    ranked = F.array_sort(F.collect_list(F.struct("n", "start", "end", "gram")))
    return (chosen.groupBy("word", "length").agg(ranked.alias("grams"))
            .select("word", "length", F.inline(rarest_until_safe(F.col("grams")))).select("word", *place))


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) both ways for words that differ by exactly one inserted, deleted or replaced character."""
    grams = stage_table(grams_of(words), "spelling-grams")
    # The longer word of a pair looks the shorter one up: behind the lost character, grams move by one.
    same = F.struct("length", "start")
    shorter = [F.struct((F.col("length") - 1).alias("length"), (F.col("start") - moved).alias("start")) for moved in (0, 1)]
    asked = signatures(grams).select("word", "gram", F.col("length").alias("own"), F.inline(F.array(same, *shorter)))
    listed = grams.select(F.col("word").alias("near"), "length", "start", "gram")
    pairs = (asked.join(listed, ["length", "start", "gram"])
             .where((F.col("length") < F.col("own")) | (F.col("word") < F.col("near")))
             .where(F.levenshtein("word", "near", 1) == 1).select("word", "near").distinct())
    return pairs.select(F.inline(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))))


def roots_of(forms: DataFrame, longest_chain: int) -> DataFrame:
    """(word, root) for every (word, form), following forms to the last; each step doubles the distance."""
    roots = stage_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    for _ in range(math.ceil(math.log2(max(1, longest_chain)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stage_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")
    return roots


def spelling_variants(words: DataFrame, shortest: int = 6, least: int = 5, dominance: int = 5) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every frequent word of ``words``, which has one row per occurrence.

    A word counts from ``shortest`` characters and ``least`` occurrences on. Its form is the most
    frequent near word (ties: the first in code-point order), if that occurs ``dominance`` times as
    often; else NULL. Its root is where its forms lead, or itself. NULL words and other columns are
    ignored, and an empty table gives no rows.
    """
    if shortest < SHORTEST_GRAM + LONGEST_GRAM - 2 or dominance < 2:  # else the first and last gram of a word may overlap
        raise ValueError(f"shortest must be at least {SHORTEST_GRAM + LONGEST_GRAM - 2} and dominance at least 2")
    counted = (words.where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("n") >= least))
    counted = stage_table(counted, "spelling-words")
    near = near_words(counted.select("word")).join(counted.withColumnsRenamed({"word": "near", "n": "near_n"}), "near")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best")["col1"]).alias("form_n"))
    frequent = F.col("form_n") >= dominance * F.col("n")
    found = stage_table(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n")), "spelling-forms")
    most = found.agg(F.max("n")).first()[0] or least
    roots = roots_of(found.where("form is not null"), 1 + int(math.log(max(1.0, most / least), dominance)))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
