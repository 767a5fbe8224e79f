"""Format-preserving pseudonymization of PII using a keyed Feistel network.

Each valid value is encoded as a mixed-radix digit sequence. The network permutes the space of all
such sequences, and the result is formatted with the value's original separators. Pseudonyms are
therefore valid values themselves, and the mapping is deterministic, collision-free and needs no
lookup table. Everything runs on built-in Spark functions, without a shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    flatten,
    floor,
    format_string,
    length,
    lit,
    pmod,
    position,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from parcelake.llm.tables import with_columns_no_inline
from parcelake.llm.text import let

_FEISTEL_ROUNDS = 10
_ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"


class PiiFormat:
    """Base class for matching, validating, encoding and decoding one type of PII."""

    kind: str
    pattern: str

    def is_valid(self, value: Column) -> Column:
        return lit(True)

    def read(self, value: Column) -> Column:
        """Encode the value as an array of (``digit``, ``radix``) structs."""
        raise NotImplementedError

    def write(self, value: Column, numerals: Column) -> Column:
        """Decode ``numerals`` into a string with the same format as ``value``."""
        raise NotImplementedError


@dataclass(frozen=True)
class CharacterFormat(PiiFormat):
    """Substitutes each character within its alphabet, preserving the ``head`` and ``tail``."""

    kind: str
    pattern: str
    alphabets: Sequence[str] = (digits,)
    head: str = ""
    tail: str = ""

    def read(self, value: Column) -> Column:
        def to_numeral(symbol: Column) -> Column:
            alphabet = self._alphabet(symbol)
            return _numeral_struct(position(symbol, alphabet) - 1, length(alphabet))

        return transform(self._symbols(value), to_numeral)

    def write(self, value: Column, numerals: Column) -> Column:
        symbols = zip_with(
            self._symbols(value),
            numerals,
            lambda symbol, digit: substring(self._alphabet(symbol), digit + 1, 1),
        )
        body = _interleave(split(self._part(value, 2), self._any_symbol), symbols)
        return concat(self._part(value, 1), body, self._part(value, 3))

    @property
    def _any_symbol(self) -> str:
        return f"[{''.join(self.alphabets)}]"

    def _part(self, value: Column, group_index: int) -> Column:
        return regexp_extract(value, f"^({self.head})(.*?)({self.tail})$", group_index)

    def _symbols(self, value: Column) -> Column:
        return regexp_extract_all(self._part(value, 2), lit(self._any_symbol), 0)

    def _alphabet(self, symbol: Column) -> Column:
        return coalesce(
            *(when(lit(chars).contains(symbol), chars) for chars in self.alphabets)
        )


class CardNumber(CharacterFormat):
    """A Luhn-validated card number whose check digit is recomputed for the pseudonym."""

    def is_valid(self, value: Column) -> Column:
        return self._checksum(value) == 0

    def write(self, value: Column, numerals: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            check_digit = pmod(-self._checksum(concat(payload, lit("0"))), 10)
            return concat(payload, check_digit.cast("string"))

        return let(
            regexp_replace(super().write(value, numerals), ".$", ""), append_check_digit
        )

    @staticmethod
    def _checksum(value: Column) -> Column:
        reversed_digits = F.reverse(_extract_numbers(value, "[0-9]"))
        weighted = transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
        total = aggregate(
            weighted, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
        )
        return total % 10


class SocialSecurityNumber(PiiFormat):
    """A US SSN with area 001-899 (excluding 666), group 01-99 and serial 0001-9999."""

    kind, pattern = "ssn", "[0-9]{3}-[0-9]{2}-[0-9]{4}"

    def is_valid(self, value: Column) -> Column:
        return ~value.rlike("^(000|666|9)|-00-|-0000")

    def read(self, value: Column) -> Column:
        area, group, serial = (_extract_numbers(value)[i] - 1 for i in range(3))
        area = area - (area >= 666).cast("int")
        return array(
            _numeral_struct(area, 898),
            _numeral_struct(group, 99),
            _numeral_struct(serial, 9999),
        )

    def write(self, value: Column, numerals: Column) -> Column:
        area, group, serial = (numerals[i] + 1 for i in range(3))
        return format_string(
            "%03d-%02d-%04d", area + (area >= 666).cast("int"), group, serial
        )


class IpAddress(PiiFormat):
    """An IPv4 address whose pseudonym preserves the number of digits in each octet."""

    kind, pattern = "ip", r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}"

    def is_valid(self, value: Column) -> Column:
        return (array_max(_extract_numbers(value)) <= 255) & ~value.rlike(r"\b0[0-9]")

    def read(self, value: Column) -> Column:
        def to_numeral(octet: Column) -> Column:
            radix = when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
            return _numeral_struct(octet - self._least_of_width(octet), radix)

        return transform(_extract_numbers(value), to_numeral)

    def write(self, value: Column, numerals: Column) -> Column:
        octets = zip_with(
            _extract_numbers(value),
            numerals,
            lambda octet, x: self._least_of_width(octet) + x,
        )
        return array_join(octets.cast("array<string>"), ".")

    @staticmethod
    def _least_of_width(octet: Column) -> Column:
        return when(octet < 10, 0).when(octet < 100, 10).otherwise(100)


@dataclass(frozen=True)
class CalendarDate(PiiFormat):
    """A date in the years 1900-2099, a range of exactly 17 * 4297 days."""

    pattern: str
    as_iso: str
    layout: str
    kind = "date"
    _FIRST, _ROWS, _COLUMNS = date(1900, 1, 1), 17, 4297

    def is_valid(self, value: Column) -> Column:
        return self._day(value).between(0, self._ROWS * self._COLUMNS - 1)

    def read(self, value: Column) -> Column:
        day_offset = self._day(value)
        row = floor(day_offset / self._COLUMNS)
        column = day_offset % self._COLUMNS
        return array(
            _numeral_struct(row, self._ROWS), _numeral_struct(column, self._COLUMNS)
        )

    def write(self, value: Column, numerals: Column) -> Column:
        new_date = date_add(lit(self._FIRST), numerals[0] * self._COLUMNS + numerals[1])
        return date_format(new_date, self.layout)

    def _day(self, value: Column) -> Column:
        parsed = regexp_replace(value, self.pattern, self.as_iso).try_cast("date")
        return datediff(parsed, lit(self._FIRST))


FORMATS = (
    CharacterFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[A-Za-z0-9.-]{1,253}\.[A-Za-z]{2,24}",
        (
            digits,
            ascii_lowercase,
            ascii_uppercase,
            _ACCENTED_LETTERS,
            _ACCENTED_LETTERS.upper(),
        ),
        tail=r"\.[A-Za-z]+",
    ),
    CardNumber(
        "card",
        "[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        head=".",
        tail=".",
    ),
    CharacterFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[1-9](?:[ -]?[0-9]){7,14}",
        head=r"\+[17]|\+..|",
    ),
    SocialSecurityNumber(),
    IpAddress(),
    CalendarDate("([0-9]{4})-([0-9]{2})-([0-9]{2})", "$1-$2-$3", "yyyy-MM-dd"),
    CalendarDate(r"([0-9]{2})\.([0-9]{2})\.([0-9]{4})", "$3-$2-$1", "dd.MM.yyyy"),
    CalendarDate("([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2", "MM/dd/yyyy"),
    CharacterFormat("secret", "[0-9a-fA-F]{32,128}", (digits, "abcdef", "ABCDEF")),
)

# A match cannot start or end inside a word or dotted number, but a date may be followed by a time.
_CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}])(?<![0-9]\.)(?:"
    + "|".join(fmt.pattern for fmt in FORMATS)
    + r")(?:(?=T[0-9]{2}:)|(?![\p{L}\p{N}]|\.[0-9]))"
)


def pseudonymize(documents: DataFrame, secret: str, reverse: bool = False) -> DataFrame:
    """Pseudonymize valid ``FORMATS`` matches in ``text`` and list their kinds in ``replaced``.

    Values that fail validation, such as a bad card number or February 30, are left unchanged. Use
    ``reverse`` with the same secret to restore the originals. Rows are processed independently and
    other columns are preserved. Null text stays null and gets an empty ``replaced`` array.

    The key appears in the query plan as ``feistel-key-`` followed by 64 hex digits. Redact it with
    ``spark.sql.redaction.string.regex`` if other users can view query plans.
    """
    key = f"feistel-key-{sha256(secret.encode()).hexdigest()}"

    def pseudonymize_line(line: Column) -> Column:
        def rebuild_line(results: Column) -> Column:
            text = _interleave(split(line, _CANDIDATE_PATTERN), results["text"])
            return _result_struct(text, flatten(results["kinds"]))

        candidates = regexp_extract_all(line, lit(_CANDIDATE_PATTERN), 0)
        results = transform(
            candidates, lambda value: _pseudonymize_value(value, key, reverse)
        )
        return when(line.rlike("[0-9@]"), let(results, rebuild_line)).otherwise(
            _result_struct(line)
        )

    lines = col("replaced")
    pseudonymized = with_columns_no_inline(
        documents, replaced=transform(split("text", "\n"), pseudonymize_line)
    )
    return pseudonymized.withColumns(
        {
            "text": array_join(lines["text"], "\n"),
            "replaced": coalesce(flatten(lines["kinds"]), array()),
        }
    )


def feistel_permute(numerals: Column, key: Column, reverse: bool = False) -> Column:
    """Apply the Feistel network to (``digit``, ``radix``) structs and return the new digits.

    Even and odd positions form the two halves. Each round shifts one half by a keyed SHA-256 hash
    of the other, and is invertible because the hashed half is left unchanged.
    """

    def apply_round(state: Column, round_number: Column) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_digits(seed: Column) -> Column:
            def shift_digit(digit: Column, index: Column) -> Column:
                digest = sha2(concat(seed, index.cast("string")), 256)
                shift = conv(substring(digest, 1, 15), 16, 10).cast("long")
                shifted = pmod(
                    digit + (-shift if reverse else shift), numerals[index]["radix"]
                )
                return when(is_fixed(index), digit).otherwise(shifted.cast("int"))

            return transform(state, shift_digit)

        fixed_half = F.filter(state, lambda _, index: is_fixed(index))
        parts = (
            part.cast("string")
            for part in (key, round_number, numerals["radix"], fixed_half)
        )
        return let(sha2(concat_ws("|", *parts), 256), shift_digits)

    rounds = sequence(lit(1), lit(_FEISTEL_ROUNDS))
    return aggregate(
        F.reverse(rounds) if reverse else rounds, numerals["digit"], apply_round
    )


def _pseudonymize_value(value: Column, key: str, reverse: bool) -> Column:
    def apply_format(format_index: Column) -> Column:
        def dispatch(fn: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(when(format_index == i, fn(fmt)) for i, fmt in enumerate(FORMATS))
            )

        kind = dispatch(lambda fmt: lit(fmt.kind))
        permuted = let(
            dispatch(lambda fmt: fmt.read(value)),
            lambda numerals: feistel_permute(numerals, concat(lit(key), kind), reverse),
        )
        pseudonym = let(
            permuted, lambda numerals: dispatch(lambda fmt: fmt.write(value, numerals))
        )
        return when(format_index.isNull(), _result_struct(value)).otherwise(
            _result_struct(pseudonym, array(kind))
        )

    matching_indices = (
        when(value.rlike(f"^(?:{fmt.pattern})$"), when(fmt.is_valid(value), i))
        for i, fmt in enumerate(FORMATS)
    )
    return let(coalesce(*matching_indices), apply_format)


def _result_struct(text: Column, kinds: Column | None = None) -> Column:
    kinds = array().cast("array<string>") if kinds is None else kinds
    return struct(text.alias("text"), kinds.alias("kinds"))


def _numeral_struct(digit: Column, radix: Column | int) -> Column:
    return struct(digit.cast("int").alias("digit"), lit(radix).alias("radix"))


def _extract_numbers(value: Column, pattern: str = "[0-9]+") -> Column:
    return regexp_extract_all(value, lit(pattern), 0).cast("array<int>")


def _interleave(separators: Column, values: Column) -> Column:
    """Interleave n + 1 separators with n values into one string, starting with a separator."""
    return array_join(
        zip_with(separators, values, lambda sep, x: concat_ws("", sep, x)), ""
    )
