"""Credentials in texts: broad candidates, thinned out by a random forest.

Every long run of key-like characters is a candidate, and so is every value
assigned to a credential's name, so nothing is missed for having an unknown
format, and most candidates are ordinary words, numbers or names. A random forest
removes them. It looks at a candidate's length, at how its characters follow each
other, at how much of it common words cover, at the path it was found in and at
the neighbouring words, and learns from labelled findings and generated examples.
"""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm.tables import land
from reelcraft.sources.tables import read_table

CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
MASK = "[SECRET]"
_CONTEXT = 40  # characters before and after a candidate that are looked at
_NAMES = ("password", "passwd", "secret", "token", "api_?key", "access_?key", "auth")
_CREDENTIAL_NAMES = rf"(?i)({'|'.join(_NAMES)})\W{{1,4}}$"
# The value is only looked at, not passed, so that assignments inside it are found as well.
ASSIGNED = re.compile(rf"""(?i)(?:{'|'.join(_NAMES)})["'\]]{{0,2}}\s{{0,4}}[:=]{{1,3}}+>?\s{{0,4}}"""
                      rf"""(?!["']?{re.escape(MASK)})"""
                      r"""(?="((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|["'`]?([^\s"'`]\S*))""")
# Shapes that issuers fix: AWS access keys, GitHub, GitLab and Slack tokens, JSON web tokens.
_ISSUED = (r"^((AKIA|ASIA)[A-Z2-7]{16}|gh[pousr]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20}"
           r"|xox[abprs]-[A-Za-z0-9-]{10,}|eyJ[A-Za-z0-9_-]{10,})$")
_FINDING = ("start long, end long, value string, before string, after string, "
            "features array<double>")


def common_words(docs: DataFrame, text_col: str = "text", share: float = 0.005) -> dict[str, int]:
    """Lower-case words of 3 to 12 letters in at least ``share`` of all texts, with their counts.

    There are at most 1/``share`` times as many as a text has words on average.
    """
    found = F.array_distinct(F.regexp_extract_all(F.lower(text_col), F.lit(r"\b([a-z]{3,12})\b")))
    words = docs.select(F.explode(found).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    least = share * docs.count()
    return {row["word"]: row["n"] for row in words.where(F.col("n") >= least).collect()}


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate: long runs, and values assigned to a credential's name.

    A value without quotes ends at white space, less closing punctuation.
    """
    spans = {found.span() for found in CANDIDATE.finditer(text)}
    for found in ASSIGNED.finditer(text):
        start, end = found.span(found.lastindex)
        if found.lastindex == 3:
            end = start + len(found[3].rstrip("\"'`.,;)]}>"))
        if start < end:
            spans.add((start, end))
    return sorted(spans)


class CandidateFeatures:
    """Numbers that describe a candidate and its surroundings."""

    def __init__(self, words: dict[str, int]):
        self.words = words
        pairs, firsts = Counter(), Counter()
        for word, n in words.items():
            for a, b in zip(word, word[1:]):
                pairs[a + b] += n
                firsts[a] += n
        self.surprise = {p: -math.log(n / firsts[p[0]]) for p, n in pairs.items()}

    def coverage(self, text: str) -> float:
        """Share of the characters that common words cover, longest words first."""
        at = covered = 0
        while at < len(text):
            size = next((n for n in range(12, 2, -1) if text[at:at + n] in self.words), 0)
            covered += size
            at += size or 1
        return covered / max(1, len(text))

    def __call__(self, value: str, before: str, after: str, path: str) -> list[float]:
        low, size = value.lower(), len(value)
        kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o"
                 for c in value]
        surprise = [self.surprise.get(low[i:i + 2], 8.0) for i in range(size - 1)]
        near = re.findall(r"\w+", before)[-1:] + re.findall(r"\w+", after)[:1]
        last = near[0].lower() if near and re.search(r"\w", before) else ""
        return [size, sum(surprise) / max(1, size - 1), sum(a != b for a, b in zip(kinds, kinds[1:])) / size,
                *(kinds.count(k) / size for k in "dulo"), len(set(value)) / size, self.coverage(low),
                path.count("/"), float(bool(re.search("(?i)test|example|sample|doc", path))),
                zlib.crc32(path.encode()) % 16, zlib.crc32(last.encode()) % 64,
                float(before.rstrip("\"' ")[-1:] in ("=", ":")), self.coverage("".join(near).lower())]


def find_candidates(docs: DataFrame, words: dict[str, int], text_col: str = "text",
                    path_col: str = "source") -> DataFrame:
    """One row per candidate: the columns of ``docs`` but the text, and a ``finding``.

    ``start`` and ``end`` count characters of the text from 0.
    """
    @F.pandas_udf(f"array<struct<{_FINDING.replace(' ', ':').replace(',:', ',')}>>")
    def findings(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        describe = CandidateFeatures(words)
        for texts, paths in batches:
            rows = []
            for text, path in zip(texts.fillna(""), paths.fillna("")):
                rows.append([])
                for start, end in candidate_spans(text):
                    value = text[start:end]
                    before, after = text[max(0, start - _CONTEXT):start], text[end:end + _CONTEXT]
                    rows[-1].append({"start": start, "end": end, "value": value, "before": before,
                                     "after": after, "features": describe(value, before, after, path)})
            yield pd.Series(rows)

    keep = [F.col(f"`{c}`") for c in docs.columns if c not in (text_col, "finding")]
    return docs.select(*keep, F.explode(findings(text_col, F.col(path_col).cast("string")))
                       .alias("finding"))


def label_by_format(findings: DataFrame) -> DataFrame:
    """``(features, label)`` of the findings whose form settles what they are.

    1: a shape that an issuer fixes, or a long run of letters and digits assigned
    to a credential's name. 0: letters alone or digits alone without such a name.
    Other findings are left out. Reviewed findings serve as well or better.
    """
    value, named = F.col("finding.value"), F.col("finding.before").rlike(_CREDENTIAL_NAMES)
    mixed = value.rlike(f"^{CANDIDATE.pattern}$") & value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    label = (F.when(value.rlike(_ISSUED) | named & mixed, 1.0)
             .when(~named & value.rlike("^([A-Za-z]+|[0-9]+)$"), 0.0))
    return findings.select("finding.features", label.alias("label")).where("label is not null")


def generated_examples(describe: CandidateFeatures, places: list[tuple[str, str, str]],
                       pairs: int = 500, seed: int = 7) -> list[tuple[list[float], float]]:
    """``(features, label)`` of random keys and passwords (1) and of words and numbers (0).

    Both stand in the same ``places`` (text before, text after, path), half of them
    assigned to a credential's name, so that only the values tell them apart. With
    them a forest knows both sides even where texts hold no credential at all.
    """
    rng, words = random.Random(seed), sorted(describe.words)
    alphabets = ["0123456789abcdef", string.ascii_letters + string.digits]
    typed = string.ascii_letters + string.digits + "!#$%&*+-.:?@^_~"
    examples = []
    for i in range(pairs):
        before, after, path = rng.choice(places)
        number = "".join(rng.choices(string.digits, k=rng.randint(16, 20)))
        harmless = "".join(rng.choices(words, k=rng.randint(4, 8))) if words and i % 4 else number
        key = "".join(rng.choices(rng.choice(alphabets), k=rng.choice((20, 32, 40, 64))))
        if i % 2:
            before += rng.choice(_NAMES).replace("?", "") + rng.choice((' = "', '="', ": ", "="))
            if words:
                harmless = rng.choice(("", " ", "_")).join(rng.choices(words, k=rng.randint(1, 4)))
            word = rng.choice(words or ["key"]).capitalize().translate(str.maketrans("aeios", "43105"))
            key = rng.choice((key, "".join(rng.choices(typed, k=rng.randint(8, 20))),
                              word + rng.choice("!#$%&*-.?@_") + str(rng.randint(0, 9999))))
        examples += [([float(number) for number in describe(value, before, after, path)], label)
                     for value, label in ((key, 1.0), (harmless, 0.0))]
    return examples


def fit_forest(labelled: DataFrame, examples: list[tuple[list[float], float]],
               max_findings: int = 20_000) -> RandomForestClassificationModel:
    """A forest fitted to ``(features, label)`` and to ``examples``, which hold both labels.

    At most ``max_findings`` of either label are used, chosen by a hash.
    """
    chosen = [labelled.select("features", "label").where(F.col("label") == label)
              .orderBy(F.xxhash64("features")).limit(max_findings) for label in (0.0, 1.0)]
    generated = labelled.sparkSession.createDataFrame(examples, "features array<double>, label double")
    sample = land(chosen[0].unionByName(chosen[1]).unionByName(generated), "labelled-findings")
    return RandomForestClassifier(numTrees=30, maxDepth=8, seed=7, maxBins=64).fit(
        sample.select(array_to_vector("features").alias("features"), "label"))


def outermost(found: DataFrame, id_col: str) -> DataFrame:
    """``found`` without credentials that lie inside another one of the same text."""
    # Long runs do not overlap: whatever holds another finding has other characters too.
    outer = found.where(~F.col("value").rlike(f"^{CANDIDATE.pattern}$")).select(
        F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("start").alias("_start"),
        F.col("end").alias("_end")).distinct()
    inside = (F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
              & (F.col("start") >= F.col("_start")) & (F.col("end") <= F.col("_end"))
              & (F.col("end") - F.col("start") < F.col("_end") - F.col("_start")))
    return found.join(outer, inside, "left_anti")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id",
                 text_col: str = "text", path_col: str = "source", threshold: float = 0.5) -> DataFrame:
    """``(id_col, text_hash, start, end, value, score)`` of every credential found.

    ``labelled`` holds ``(features, label)`` of findings; without it the findings
    in ``docs`` whose form is conclusive are used. ``text_hash`` tells apart rows
    that repeat an id. Null and empty texts have no findings and a null path counts
    as empty. Other columns are not read.
    """
    texts = docs.select(F.col(id_col), F.xxhash64(text_col).alias("text_hash"),
                        F.col(path_col).alias("_path"), F.col(text_col).alias("_text"))
    words = common_words(texts, "_text")
    found = land(find_candidates(texts, words, "_text", "_path"), "candidates")
    places = [(row["before"], row["after"], row["path"] or "") for row in found.select(
        "finding.before", "finding.after", F.col("_path").cast("string").alias("path"))
        .orderBy(F.xxhash64("before", "after", "path")).limit(200).collect()]
    model = fit_forest(labelled if labelled is not None else label_by_format(found),
                       generated_examples(CandidateFeatures(words), places or [("", "", "")]))
    spans = found.select(id_col, "text_hash", "finding.start", "finding.end", "finding.value",
                         array_to_vector("finding.features").alias("features"))
    scored = model.transform(spans).withColumn("score", vector_to_array("probability")[1])
    return outermost(land(scored.where(F.col("score") >= threshold).select(
        id_col, "text_hash", "start", "end", "value", "score"), "secrets"), id_col)


def masked_text(text: str, spans: str) -> Column:
    """The text column with every span in ``spans`` (an array of start and end) masked."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def mask(text: str | None, found: list | None) -> str | None:
            if text is None or found is None:
                return text
            parts, done = [], 0
            for span in sorted(found, key=lambda s: s["start"]):
                if span["start"] >= done:
                    parts += [text[done:span["start"]], MASK]
                done = max(done, span["end"])
            return "".join(parts) + text[done:]
        return pd.Series([mask(*row) for row in zip(texts, spans)], dtype=object)
    return masked(F.col(text), F.col(spans))


def redact_secrets(docs: DataFrame, found: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``docs`` with the credentials in ``found`` masked; all rows and columns stay."""
    spans = land(found.groupBy(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"))
                 .agg(F.collect_set(F.struct("start", "end")).alias("_spans")), "secret-spans")
    same = docs[id_col].eqNullSafe(spans["_id"]) & (F.xxhash64(docs[text_col]) == spans["_hash"])
    joined = docs.join(spans.hint("merge"), same, "left")
    return joined.select(*(masked_text(text_col, "_spans").alias(c) if c == text_col
                           else docs[f"`{c}`"] for c in docs.columns))


def secret_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place and score of every credential in the documents; the value itself is hashed."""
    found = find_secrets(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "start", "end", F.sha2("value", 256).alias("value_sha256"), "score")
