"""Column expressions on texts and arrays that several operators share."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def whitespace_to_spaces(text: Column) -> Column:
    """The text with a plain space for each ASCII white space character."""
    return F.regexp_replace(text, r"[\x09-\x0D]", " ")


def words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(whitespace_to_spaces(text), " "), "")


def ascii_lower(text: Column) -> Column:
    """The text with A to Z, and no other letters, in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def row_key() -> Column:
    """Sixteen bytes that tell a document from every other, except those with its ``doc_id`` and ``text``."""
    both = F.concat_ws(
        ":", null_to_empty(F.col("doc_id").cast("string")), null_to_empty("text")
    )
    return F.unhex(F.substring(F.sha2(both, 256), 1, 32)).alias("row_key")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once.

    An expression named inside an array function's lambda is otherwise computed for every element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(numbers: Column) -> Column:
    """The sum of an array."""
    return F.aggregate(
        numbers, F.lit(0).cast("long"), lambda so_far, number: so_far + number
    )


def prefix_sums(numbers: Column) -> Column:
    """The prefix sums of an array, by doubling; appending one sum at a time would be quadratic."""

    def add_earlier(sums: Column, step: Column) -> Column:
        reach = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda own, i: own + F.coalesce(F.get(sums, i - reach), F.lit(0))
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.length(F.bin(F.size(numbers))) - 1), numbers, add_earlier
    )
