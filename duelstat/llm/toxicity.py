"""Score texts for toxicity by a weighted finite-state grammar over clauses.

Small transducers run one after another over a clause: the first turns words into signs
(insult, slight, threat, target, negation, reported speech), the next joins neighbouring signs
into patterns such as an insult aimed at someone, and the last softens what is denied or only
quoted. Every matched clause then counts by how rarely clean texts of that length hold its
pattern. Insults of any language are learned as word stems from the labelled texts; a short
general list only helps where few labels exist.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duelstat.runtime import stage_table

#: Labelled texts that are used for learning, at most; taken by hash of their id.
LEARNING_TEXTS = 20_000
STEM_LETTERS = range(4, 13)
#: Least log-likelihood ratio of a learned stem; chance alone gives it to about one stem in ten million.
SURE = 16.0
#: A stem must be so many times as common in toxic texts as in clean ones.
TELLING = 10
#: Below this a stem that clean texts use too is a slight, not an insult.
PLAIN_INSULT = 300

INSULTS = (  # common insults in English, German, French and Spanish
    "asshole", "bastard", "bitch", "coward", "creep", "cretin", "dickhead", "dumbass", "fool", "idiot", "imbecile", "jerk",
    "liar", "moron", "scumbag", "stupid", "arschloch", "dummkopf", "idioten", "schwachkopf", "trottel", "abruti", "connard",
    "crétin", "imbécile", "salaud", "cabrón", "estúpido", "gilipollas", "idiota", "pendejo")
THREATS = ("kill", "hurt", "destroy", "beat")
TARGETS = ("you", "your", "he", "she", "they", "them", "people", "du", "ihr", "tu", "vous", "tú", "usted")
NEGATIONS = ("not", "never", "no", "isn't", "aren't", "nicht", "kein", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "wrote", "called", "quote", "sagte", "dit", "dijo")

WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)*")
CLAUSE = re.compile(r"[.!?;:\n]+")
CLAUSE_WORDS = 40  # text without punctuation is read in stretches of this length

#: Signs to patterns: state and sign give the next state. A clause ends in the state it reaches.
JOINING = {
    ("start", "target"): "target", ("start", "insult"): "insult", ("start", "threat"): "threat", ("start", "slight"): "slight",
    ("target", "insult"): "aimed insult", ("target", "threat"): "aimed threat", ("target", "slight"): "slight",
    ("slight", "slight"): "repeated slight", ("slight", "insult"): "repeated insult", ("slight", "threat"): "aimed threat",
    ("repeated slight", "insult"): "repeated insult", ("repeated slight", "threat"): "aimed threat",
    ("insult", "target"): "aimed insult", ("insult", "insult"): "repeated insult", ("insult", "threat"): "aimed threat",
    ("threat", "target"): "aimed threat", ("threat", "insult"): "aimed threat",
    ("aimed insult", "insult"): "repeated insult", ("aimed insult", "threat"): "aimed threat",
    ("repeated insult", "threat"): "aimed threat",
}
#: How many clauses of a pattern a million words of clean text are believed to hold before any was
#: seen, and how many words that belief is worth.
BELIEFS = {"insult": 5, "aimed insult": 3, "repeated insult": 1, "slight": 200, "repeated slight": 20,
           "threat": 100, "aimed threat": 30}
BELIEF_WORDS = 100_000
SOFTENED = 300  # so many times as often is a pattern denied or reported in clean texts
UNEVEN = 3  # so many times the average rate is still usual in a single clean text
DENSEST = 0.05  # matched clauses a word in very toxic texts; more counts no further
TOXIC_SHARE = 0.1  # of all texts, believed before labels were seen


class Grammar(NamedTuple):
    """Signs of whole words and of stems, and what clean texts hold of each pattern."""

    words: dict[str, str]
    stems: dict[str, str]
    openings: frozenset[str]  # the first letters of all words and stems that can harm
    rates: dict[str, float]  # matched clauses a word in clean texts
    base: float  # log odds of a toxic text before its clauses are known
    rest: float  # score of a text without any matched clause


def seed_signs(insults: Iterable[str] = INSULTS) -> dict[str, str]:
    lists = {"insult": insults, "threat": THREATS, "target": TARGETS, "negation": NEGATIONS, "report": REPORTS}
    return {word: sign for sign, words in lists.items() for word in words}


def signs(words: Iterable[str], grammar: Grammar) -> Iterator[str]:
    """First transducer: known words and stems become signs, other words vanish."""
    for word in words:
        sign = grammar.words.get(word)
        if sign is None and word[:STEM_LETTERS[0]] in grammar.openings:
            sign = next((grammar.stems[word[:n]] for n in STEM_LETTERS if n <= len(word) and word[:n] in grammar.stems), None)
        if sign:
            yield sign


def pattern_of(clause: Iterable[str]) -> str | None:
    """Second and third transducer: the pattern that a clause's signs form, with what softens it."""
    state, softened = "start", ""
    for sign in clause:
        if sign in ("negation", "report"):
            softened = softened or ("denied " if sign == "negation" else "reported ")
        else:
            state = JOINING.get((state, sign), state)
    return softened + state if state in BELIEFS else None


def matched_clauses(text: str, grammar: Grammar) -> tuple[list[str], int]:
    """Patterns of all harmful clauses of the whole text, and its number of words."""
    lowered = text.lower()
    spoken = WORD.findall(lowered)
    candidates = {w for w in spoken if w[:STEM_LETTERS[0]] in grammar.openings}
    harmful = {w for w in candidates if not {"insult", "slight", "threat"}.isdisjoint(signs([w], grammar))}
    found = []
    if harmful:
        for clause in CLAUSE.split(lowered):
            words = WORD.findall(clause)
            for start in range(0, len(words), CLAUSE_WORDS):
                part = words[start:start + CLAUSE_WORDS]
                pattern = None if harmful.isdisjoint(part) else pattern_of(signs(part, grammar))
                if pattern:
                    found.append(pattern)
    return found, len(spoken)


def score(text: str, grammar: Grammar) -> float:
    """The chance that a text with these matched clauses is toxic.

    Each pattern adds the log-likelihood ratio of its count at the text's own rate against the rate
    of clean texts, so one chance match in a long text weighs little and a dense text much.
    """
    found, words = matched_clauses(text, grammar)
    if not found:
        return grammar.rest
    odds = grammar.base
    for pattern, count in Counter(found).items():
        clean, rate = UNEVEN * grammar.rates[pattern], min(count / words, DENSEST)
        if rate > clean:
            odds += count * math.log(rate / clean) - words * (rate - clean)
    return 1 / (1 + math.exp(-min(odds, 30.0)))


def learn_stems(labelled: DataFrame) -> dict[str, str]:
    """Stems that toxic texts use far more than clean ones, with their signs, from (text, toxic).

    A stem is judged by its distinct contexts, a word and the one before it, because copies of a
    text repeat its contexts but add none. A stem that nearly always goes on with one letter is
    left to the longer one: "pathetic" teaches nothing about "path". Of nested stems the shortest stays.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}]+"), F.lit(0))
    spoken = labelled.select("toxic", words.alias("words"))
    pairs = spoken.select("toxic", F.explode(F.arrays_zip(
        F.col("words").alias("word"), F.concat(F.array(F.lit("")), F.col("words")).alias("before"))).alias("p"))
    contexts = (pairs.where("p.word is not null").groupBy("p.word", "p.before")
                .agg(F.max("toxic").alias("toxic"), F.min("toxic").alias("clean")))
    by_word = stage_table(contexts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("clean")).alias("clean")), "toxicity-words")
    toxic, clean = (float(n or 0) for n in by_word.agg(F.sum("toxic"), F.sum("clean")).first())
    if not toxic or not clean:
        return {}
    prefixes = F.transform(F.array(*[F.lit(n) for n in STEM_LETTERS]), lambda n: F.substring("word", F.lit(1), n))
    stems = (by_word.select("toxic", "clean", F.explode(F.array_distinct(prefixes)).alias("stem"))
             .where(F.length("stem") >= STEM_LETTERS[0]).groupBy("stem")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    share = toxic / (toxic + clean)
    part = lambda n, expected: F.when(n > 0, n * F.log(n / ((F.col("toxic") + F.col("clean")) * expected))).otherwise(0.0)
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5) * (clean / toxic)
    sure = (stems.withColumn("ratio", ratio)
            .where((F.col("ratio") >= TELLING)
                   & (part(F.col("toxic"), share) + part(F.col("clean"), 1 - share) >= SURE)))
    rows = {row["stem"]: row for row in sure.collect()}
    longest = Counter()
    for stem, row in rows.items():
        longest[stem[:-1]] = max(longest[stem[:-1]], row["toxic"])
    kept: dict[str, str] = {}
    for stem in sorted(rows, key=lambda s: (len(s), s)):
        row = rows[stem]
        if longest[stem] < 0.9 * row["toxic"] and not any(stem[:n] in kept for n in STEM_LETTERS):
            kept[stem] = "slight" if row["clean"] >= 3 and row["ratio"] < PLAIN_INSULT else "insult"
    return kept


def learn_rates(labelled: DataFrame, grammar: Grammar) -> Grammar:
    """Pattern rates of clean texts, on top of the beliefs, and the shares of toxic texts."""
    def patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                found, words = matched_clauses(text, grammar)
                rows.append(("some" if found else "none", toxic, 1))
                if not toxic:
                    rows += [("words", 0, words), *((pattern, 0, n) for pattern, n in Counter(found).items())]
            yield pd.DataFrame(rows, columns=["name", "toxic", "n"])

    counted = {(row["name"], row["toxic"]): row["n"] for row in
               labelled.select("text", "toxic").mapInPandas(patterns, "name string, toxic long, n long")
               .groupBy("name", "toxic").agg(F.sum("n").alias("n")).collect()}
    seen = lambda name, toxic=0: counted.get((name, toxic), 0)
    rates = {prefix + name: (seen(prefix + name) + belief * more * BELIEF_WORDS / 1e6) / (seen("words") + BELIEF_WORDS)
             for name, belief in BELIEFS.items() for prefix, more in (("", 1), ("denied ", SOFTENED), ("reported ", SOFTENED))}
    toxic = seen("some", 1) + seen("none", 1) + 10 * TOXIC_SHARE
    clean = seen("some") + seen("none") + 10 * (1 - TOXIC_SHARE)
    rest = (seen("none", 1) + 0.1) / (seen("none", 1) + seen("none") + 2)
    return grammar._replace(rates=rates, base=math.log(toxic / clean), rest=min(rest, toxic / (toxic + clean)))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, which never takes part in learning."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def learn_grammar(documents: DataFrame, labels: DataFrame, insults: Iterable[str] = INSULTS) -> Grammar:
    """Stems and rates from labelled documents that are not held out, at most ``LEARNING_TEXTS``."""
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARNING_TEXTS))
    labelled = stage_table(documents.select("doc_id", F.col("text")).where("text is not null").join(chosen, "doc_id")
                           .select("text", "toxic"), "toxicity-labelled")
    stems = learn_stems(labelled)
    openings = frozenset(w[:STEM_LETTERS[0]] for w in [*insults, *THREATS, *stems])
    return learn_rates(labelled, Grammar(seed_signs(insults), stems, openings, {}, 0.0, 0.0))


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.7,
                    insults: Iterable[str] = INSULTS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every document; a NULL text is scored as empty.

    Only texts enter a score. Without labels the words in ``insults`` and the beliefs decide. Repeated
    rows are scored alike, an empty table gives no rows, and other columns are ignored.
    """
    grammar = learn_grammar(documents, labels, insults)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": [score(text, grammar) for text in batch["text"]]})

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = documents.select("doc_id").schema["doc_id"].dataType.simpleString()
    return (texts.mapInPandas(rows, f"doc_id {kind}, score double")
            .select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
