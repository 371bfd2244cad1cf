"""Match people's names that differ by case, accents, blanks or one typo."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def plain_form(name: str) -> str:
    """A name without accents, upper case and white space."""
    marked = unicodedata.normalize("NFD", name)
    return "".join("".join(c for c in marked if unicodedata.category(c) != "Mn").lower().split())


@F.arrow_udf(T.StringType())
def plain_name(names: pa.Array) -> pa.Array:
    return pa.array([None if n is None else plain_form(n) for n in names.to_pylist()], pa.string())


@F.arrow_udf(T.ArrayType(T.StringType()))
def neighbourhood(forms: pa.Array) -> pa.Array:
    """A form and all that is left of it when one character goes."""
    return pa.array([sorted({f, *(f[:i] + f[i + 1 :] for i in range(len(f)))}) for f in forms.to_pylist()], pa.list_(pa.string()))


def _one_swap(a: Column, b: Column) -> Column:
    """Whether two neighbouring characters of ``a`` change places in ``b``."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.char_length(a))) == b
    return (F.char_length(a) == F.char_length(b)) & (F.char_length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.char_length(a) - 1, F.lit(1))), swapped)


def similar_names(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of rows whose names match, and the typos between them (0 or 1).

    ``left`` has display_name and ``right`` has name; all columns stay. Two
    forms with one typo between them have a common form with one character
    less, so different forms meet on those and only such pairs are compared.
    Names without letters match nothing.
    """
    left = left.withColumn("_left", plain_name(F.col("display_name"))).where("_left <> ''")
    right = right.withColumn("_right", plain_name(F.col("name"))).where("_right <> ''")
    keyed = lambda rows, form: rows.select(form).distinct().select(form, F.explode(neighbourhood(F.col(form))).alias("_key"))
    pairs = keyed(left, "_left").join(keyed(right, "_right"), "_key").select("_left", "_right").distinct()
    a, b = F.col("_left"), F.col("_right")
    typos = F.when(a == b, 0).when((F.levenshtein(a, b) == 1) | _one_swap(a, b), 1)
    pairs = pairs.withColumn("typos", typos).where("typos IS NOT NULL")
    return left.join(pairs, "_left").join(right, "_right").drop("_left", "_right")
