"""Text helpers for the knowledge store: trimming, content ids, tokens, hashed vectors.

All of them are built-in Spark expressions, so they run inside generated code
on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space).
WHITE_SPACE = ("\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
# A token is a maximal run of Unicode letters and decimal digits.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"


def trim_text(col: Column) -> Column:
    """Remove leading and trailing Unicode white space; case and inner text are kept."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def blank_to_null(col: Column) -> Column:
    """The trimmed text, or NULL when nothing is left."""
    t = trim_text(col)
    return F.when(t != "", t)


def _field(col: Column) -> Column:
    value = F.coalesce(col, F.lit(""))
    return F.concat(F.length(value).cast("string"), F.lit(":"), value)


def item_id(kind: Column, question: Column, content: Column) -> Column:
    """Content id of a knowledge item.

    The lower-case hex SHA-256 of kind, question and content, each written as
    its length in characters, a colon and the text (NULL as empty). Length
    prefixes keep ('ab', 'c') and ('a', 'bc') apart.
    """
    return F.sha2(F.concat(_field(kind), _field(question), _field(content)), 256)


def tokens(col: Column) -> Column:
    """Lower-cased tokens of a text; NULL for NULL text."""
    return F.regexp_extract_all(F.lower(col), F.lit(TOKEN_PATTERN), 0)


def wording(question: Column) -> Column:
    """The lower-case tokens of a question joined by blanks; NULL when it has none."""
    text = F.array_join(tokens(question), " ")
    return F.when(text != "", text)


def word_count(col: Column) -> Column:
    """Number of white-space separated words; 0 for NULL or blank text."""
    t = trim_text(col)
    return F.when(t.isNull() | (t == ""), F.lit(0)).otherwise(F.size(F.split(t, r"(?U)\s+")))


def hashed_embedding(col: Column, dim: int = 64) -> Column:
    """Unit-length vector of hashed token counts (feature hashing).

    Each token goes to bucket (first four bytes of the MD5 of its UTF-8, read
    as an unsigned big-endian integer) mod ``dim``; the counts are divided by
    their Euclidean norm. No token gives all zeros; NULL text gives NULL.

    The bucket list is folded into the count vector by one ``aggregate``, so
    each text is tokenized and hashed once; the fold's finishing step scales
    the counts by their norm.
    """
    buckets = F.transform(tokens(col), lambda t: F.pmod(
        F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"), F.lit(dim)).cast("int"))
    zeros = F.array_repeat(F.lit(0.0), dim)

    def add(acc, b):
        return F.transform(acc, lambda v, i: F.when(i == b, v + 1.0).otherwise(v))

    def unit(acc):
        norm = F.sqrt(F.aggregate(acc, F.lit(0.0), lambda s, c: s + c * c))
        return F.transform(acc, lambda c: F.when(norm > 0, c / norm).otherwise(F.lit(0.0)).cast("float"))

    return F.aggregate(buckets, zeros, add, unit)
