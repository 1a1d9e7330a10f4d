"""Fill-in-the-middle examples: texts cut at two unit borders and put in another order.

A model learns to fill gaps from texts given as prefix and suffix first, middle
last.  One full match of the repeated unit (a line, say) keeps the end of every
repetition, so the number of units and both cuts are read from the match.
Rows are handled one by one: nothing is shuffled.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
LINE = r"[^\n]*\n|[^\n]+"


@dataclass(frozen=True)
class Plan:
    """What is cut (``unit``, a pattern) and how often.

    Of 100 texts, ``cut`` are cut; of 100 of these, ``suffix_first`` put the suffix first.
    ``seed`` and a row's key decide alone, so reruns agree.
    """
    unit: str = LINE
    seed: int = 7
    cut: int = 100
    suffix_first: int = 50


def draws(seed: int, key: object) -> list[int]:
    """Four 32-bit numbers drawn for a key (null: the empty text)."""
    name = f"{seed}:{'' if key is None else key}"
    digest = hashlib.sha256(name.encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def infill(plan: Plan, units: regex.Pattern, key: object, text: str | None) -> tuple[int, str, int | None, int | None, str]:
    """Number of units, form (plain, psm or spm), length of prefix and middle, and the text in that form."""
    text = text or ""
    match = units.fullmatch(text)
    if match is None:
        raise ValueError(f"the text of {key} is no sequence of units")
    ends = match.ends(1)
    n = len(ends)
    first, second, rate, order = draws(plan.seed, key)
    if not text or PREFIX in text or SUFFIX in text or MIDDLE in text or rate % 100 >= plan.cut:
        return n, "plain", None, None, text
    ends.append(0)  # a cut after no unit; ends[-1] finds it
    a, b = sorted((first % (n + 1), second % (n + 1)))
    start, stop = ends[a - 1], ends[b - 1]
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < plan.suffix_first:
        return n, "spm", start, stop - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, stop - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def with_infilling(docs: DataFrame, plan: Plan = Plan(), key: str = "doc_id", text: str = "text", name: str = "infilling") -> DataFrame:
    """``docs`` with a struct ``name``: n, form, prefix_chars, middle_chars, output.

    ``n`` counts the units of the whole text.  A text that is null, empty,
    holds one of the three marks or isn't drawn stays as it is (``plain``, null
    an empty text), without lengths.  Rows of equal key are cut alike; an empty
    table stays empty.  A text that the unit can't cover raises an error.
    """
    units = f"({plan.unit})*+"

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def cut(keys: pa.Array, texts: pa.Array) -> pa.Array:
        pattern = regex.compile(units)
        rows = [infill(plan, pattern, k.as_py(), t.as_py()) for k, t in zip(keys, texts)]
        columns = list(zip(*rows)) or [()] * 5
        kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values())], names=list(kinds))

    return docs.withColumn(name, cut(F.col(key), F.col(text)))


def restored(form: Column, output: Column) -> Column:
    """The original text, put together again from its form and output.

    Each mark occurs once in a cut text, and marks can't overlap what lies beside them.
    """
    part = lambda text, mark, i: F.element_at(F.split(text, mark, 2), i)
    head, middle = part(output, MIDDLE, 1), part(output, MIDDLE, 2)
    prefix_first = F.concat(F.substring(part(head, SUFFIX, 1), len(PREFIX) + 1, 2**31 - 1), middle, part(head, SUFFIX, 2))
    suffix_first = F.concat(part(head, PREFIX, 2), middle, F.substring(part(head, PREFIX, 1), len(SUFFIX) + 1, 2**31 - 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(output)


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut at lines, with checksums of the output and of the text restored from it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = with_infilling(docs).select("doc_id", "infilling.*")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                      digest(restored(F.col("form"), F.col("output"))).alias("restored_sha256"))
