"""Join texts that differ by a few characters, without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names up to this length are indexed by their deletions, whose number grows with the square of the length.
SHORT = 24


def _one_shorter(texts: Column) -> Column:
    """The texts, and each of them without any one of its characters."""
    without_one = lambda text: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
        lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)),
    )
    return F.array_distinct(F.concat(texts, F.flatten(F.transform(texts, without_one))))


def _deletions(text: Column, most: int) -> Column:
    texts = F.array(text)
    for _ in range(most):
        texts = _one_shorter(texts)
    return texts


def _pieces(text: Column, most: int) -> Column:
    """``text`` cut into one piece more than edits are allowed, with the text's length and the piece's number."""
    length, count = F.length(text), most + 1

    def piece(number: Column) -> Column:
        start = F.floor(length * number / count)
        end = F.floor(length * (number + 1) / count)
        return F.struct(length.alias("length"), number.alias("number"), F.substr(text, (start + 1).cast("int"), (end - start).cast("int")).alias("piece"))

    return F.transform(F.sequence(F.lit(0), F.lit(most)), piece)


def _places(text: Column, most: int) -> Column:
    """Every part of ``text`` that can be a piece of another text within ``most`` edits."""
    count = most + 1

    def parts(length: Column) -> Column:
        def shifted(number: Column) -> Column:
            start = F.floor(length * number / count)
            end = F.floor(length * (number + 1) / count)
            return F.transform(
                F.filter(F.sequence(start - most, start + most), lambda at: at >= 0),
                lambda at: F.struct(length.alias("length"), number.alias("number"), F.substr(text, (at + 1).cast("int"), (end - start).cast("int")).alias("piece")),
            )

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(most)), shifted))

    lengths = F.sequence(F.length(text) - most, F.length(text) + most)
    return F.array_distinct(F.flatten(F.transform(lengths, parts)))


def similar_texts(left: DataFrame, right: DataFrame, left_name: str, right_name: str, most: int = 2, short: int = SHORT) -> DataFrame:
    """All pairs of a text of ``left`` and one of ``right`` within ``most`` single-character edits.

    Returns ``(left_name, right_name, distance)`` once per pair; the inputs' columns of
    these names hold the texts. NULL and empty texts match nothing; repeats count once.

    Two texts within ``most`` edits become equal when up to ``most`` characters are taken
    out of each, so short texts meet at the texts that remain. Of a longer text cut into
    ``most + 1`` pieces, one piece is whole in the other text, at most ``most`` places off;
    longer texts meet there. Texts of nearly the limit's length take both ways.
    """
    a, b = (df.select(F.col(c).alias(c)).where(F.length(c) > 0).distinct() for df, c in ((left, left_name), (right, right_name)))
    is_short = lambda c: F.length(c) <= short + most
    near = [df.where(is_short(c)).select(c, F.explode(_deletions(F.col(c), most)).alias("key")) for df, c in ((a, left_name), (b, right_name))]
    is_long = lambda c: F.length(c) > short
    far = [
        df.where(is_long(c)).select(c, F.explode(keys(F.col(c), most)).alias("key"))
        for df, c, keys in ((a, left_name, _pieces), (b, right_name, _places))
    ]
    distance = F.levenshtein(F.col(left_name), F.col(right_name), most)
    found = [x.join(y, "key").select(left_name, right_name, distance.alias("distance")).where("distance >= 0") for x, y in (near, far)]
    return found[0].unionByName(found[1]).distinct()
