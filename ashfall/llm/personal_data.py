"""Pseudonyms for personal data that keep its format.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are
found by pattern and validated (checksum, ranges, calendar).  A valid value is
replaced by another valid value of the same format through a keyed Feistel
permutation: different values never share a pseudonym, and equal values get equal
ones in every document, so records stay linked.  E-mail addresses, which have no
fixed format to permute, become ``u<digits>@example.org`` with a keyed digest.
Everything else in a text stays as it is.

A text is cut at its matches, the matches are replaced and the pieces are put
together again, all in DataFrame functions.  The key is a secret: whoever has it
can undo the permutation.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ashfall.llm.common import let, read_documents

ROUNDS = 6
# Dates from 1900-01-01 to 2099-12-31, counted in days: 17 x 4297 of them.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,63}(?![A-Za-z0-9])"
IPV4 = r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\w|\.[0-9])"
PHONE = r"(?<![\w.])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?!\w)"
# Numbers with a country code in any grouping, and the usual forms within the United States, France, Spain and Germany.
# A row of further numbers before or after speaks for a table.
WORLD_PHONE = (r"(?:(?<![\w+])\+[1-9](?:[ ./()-]{0,2}[0-9]){7,14}|(?<![\w.+/-])(?<![0-9] )(?:"
               r"[2-9][0-9]{2} [0-9]{3} [0-9]{4}|0[1-9](?:[ .-]?[0-9]{2}){4}|[6-9][0-9]{2}(?:[ .-][0-9]{3}){2}|"
               r"0[1-9][0-9]{1,3}(?: |/|-| / )[0-9]{3,4} ?[0-9]{2} ?[0-9]{0,2}))(?![\w/-]|[ .]?[0-9])")
SSN = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
CARD = (r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
        r"(?!\w)")
DATE = (r"(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})"
        r"(?![\w/-]|\.[0-9])")
ANY = "|".join((EMAIL, PHONE, WORLD_PHONE, IPV4, SSN, DATE, CARD))


def keyed_number(key: str, *parts: Column) -> Column:
    """A number below 2^60 that only the key's owner can predict."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def permute(value: Column, low: Column, high: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the numbers 0 to low * high - 1.

    The number is split into two digits of base ``high`` and ``low``, and each in
    turn is shifted by a keyed function of the other.
    """
    def turn(state: Column, i: Column) -> Column:
        left = F.pmod(state["left"] + keyed_number(key, F.lit(kind), i, state["right"]), high)
        return let(left, lambda x: F.struct(
            x.alias("left"), F.pmod(state["right"] + keyed_number(key, F.lit(kind), -i, x), low).alias("right")))

    start = F.struct(F.floor(value / low).cast("long").alias("left"), F.pmod(value, low).alias("right"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["left"] * low + s["right"])


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def refill(match: Column, digits: Column) -> Column:
    """``match`` with its digits, from the right, replaced by ``digits``; separators stay."""
    skip = F.length(digits_of(match)) - F.length(digits)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("seen"))

    def put(state: Column, i: Column) -> Column:
        char = F.substring(match, i, F.lit(1))
        is_digit = char.between("0", "9")
        new = F.when(is_digit & (state["seen"] >= skip), F.substring(digits, state["seen"] - skip + 1, F.lit(1)))
        return F.struct(F.concat(state["text"], F.coalesce(new, char)).alias("text"),
                        (state["seen"] + is_digit.cast("int")).alias("seen"))

    return F.aggregate(F.sequence(F.lit(1), F.length(match)), start, put, lambda s: s["text"])


def padded(value: Column, width: Column | int) -> Column:
    return F.lpad(value.cast("string"), width, "0")


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number, divisible by ten for a valid one."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _card(match: Column, key: str) -> Column:
    """The first digit stays, the last is the new check digit."""
    def other(d: Column) -> Column:
        n = F.length(d) - 2
        ten = F.array(*[F.expr(f"{10 ** k}L") for k in range(10)])
        low, high = F.get(ten, F.floor(n / 2).cast("int")), F.get(ten, F.ceil(n / 2).cast("int"))
        middle = F.substring(d, F.lit(2), n).cast("long")
        body = F.concat(F.substring(d, 1, 1), padded(permute(middle, low, high, key, "card"), n))
        return let(body, lambda b: F.concat(
            b, F.pmod(-luhn_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return let(digits_of(match), lambda d: F.when(luhn_sum(d) % 10 == 0, refill(match, other(d))))


def _phone(match: Column, key: str) -> Column:
    """The last ten digits are permuted; a country code stays."""
    half = F.expr("100000L")
    return refill(match, padded(permute(F.right(digits_of(match), F.lit(10)).cast("long"), half, half, key, "phone"), 10))


def _world_phone(match: Column, key: str) -> Column:
    """The last eight digits are permuted, so a number keeps its pseudonym with and without its country code.

    North American numbers are treated like those of the form above.
    """
    half = F.expr("10000L")
    american = match.rlike(r"^(?:\+1|[2-9][0-9]{2} [0-9]{3} [0-9]{4}$)")
    return F.when(american & (F.length(digits_of(match)) >= 10), _phone(match, key)).otherwise(refill(
        match, padded(permute(F.right(digits_of(match), F.lit(8)).cast("long"), half, half, key, "world phone"), 8)))


def _ssn(match: Column, key: str) -> Column:
    """Valid numbers have area 001-899 without 666, group 01-99 and serial 0001-9999."""
    area, group, serial = (F.split(match, "-")[i].cast("long") for i in range(3))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    index = ((area - 1 - (area > 666).cast("int")) * 99 + group - 1) * 9999 + serial - 1

    def text(x: Column) -> Column:
        place = F.floor(x / (99 * 9999))
        return F.concat_ws("-", padded(place + 1 + (place >= 665).cast("int"), 3),
                           padded(F.floor(x / 9999) % 99 + 1, 2), padded(x % 9999 + 1, 4))
    return F.when(valid, let(permute(index, F.expr("9999L"), F.expr(f"{898 * 99}L"), key, "ssn"), text))


def _ipv4(match: Column, key: str) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda x: x.cast("long"))
    number = F.aggregate(parts, F.expr("0L"), lambda a, x: a * 256 + x)
    half = F.expr("65536L")

    def text(x: Column) -> Column:
        return F.concat_ws(".", *[(F.shiftright(x, s) % 256).cast("string") for s in (24, 16, 8, 0)])
    return F.when(F.forall(parts, lambda x: x < 256), let(permute(number, half, half, key, "ipv4"), text))


def _date(match: Column, key: str) -> Column:
    """Three forms: 2001-12-31, 12/31/2001 and 31.12.2001."""
    form = F.when(match.contains("-"), F.lit(0)).when(match.contains("/"), F.lit(1)).otherwise(F.lit(2))
    forms = ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy")
    number = digits_of(match)
    iso = F.when(form == 0, match).when(
        form == 1, F.concat_ws("-", F.right(number, F.lit(4)), F.substring(number, 1, 2), F.substring(number, 3, 2))
    ).otherwise(F.concat_ws("-", F.right(number, F.lit(4)), F.substring(number, 3, 2), F.substring(number, 1, 2)))
    day = F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), F.lit(FIRST_DAY).cast("date")).cast("long")
    moved = permute(day, F.expr(f"{DAYS[1]}L"), F.expr(f"{DAYS[0]}L"), key, "date").cast("int")

    def text(d: Column) -> Column:
        date = F.date_add(F.lit(FIRST_DAY).cast("date"), d)
        return F.when(form == 0, F.date_format(date, forms[0])).when(
            form == 1, F.date_format(date, forms[1])).otherwise(F.date_format(date, forms[2]))
    return F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), let(moved, text))


def _email(match: Column, key: str) -> Column:
    return F.concat(F.lit("u"), padded(keyed_number(key, F.lit("email"), F.lower(match)), 19), F.lit("@example.org"))


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of one match of ``ANY``, or the match itself when it is not valid."""
    def whole(pattern: str) -> Column:
        return match.rlike(f"^(?:{pattern})$")
    return F.coalesce(
        F.when(match.contains("@"), _email(match, key))
        .when(whole(PHONE), _phone(match, key)).when(whole(WORLD_PHONE), _world_phone(match, key))
        .when(whole(IPV4), _ipv4(match, key))
        .when(whole(SSN), _ssn(match, key)).when(whole(DATE), _date(match, key))
        .otherwise(_card(match, key)), match)


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced.

    ``count`` names an added column with the number of values replaced.  NULL and
    empty texts stay as they are; other columns are not read.
    """
    t = F.col(text)
    found = F.regexp_extract_all(t, F.lit(f"({ANY})"), F.lit(1))
    gaps = F.split(t, ANY)
    pieces = F.zip_with(gaps, F.col("_new"), lambda gap, m: F.concat(gap, F.coalesce(m, F.lit(""))))
    hit = t.rlike(ANY)
    out = (docs.withColumn("_found", F.when(hit, found)).withColumn("_new", F.when(
        F.col("_found").isNotNull(), F.transform("_found", lambda m: pseudonym(m, key)))))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    if count:
        out = out.withColumn(count, F.when(F.col("_found").isNotNull(), changed).otherwise(0).cast("long"))
    return (out.withColumn(text, F.when(F.col("_new").isNotNull(), F.array_join(pieces, "")).otherwise(t))
            .drop("_found", "_new"))


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session's pseudonyms, from the setting ``spark.ashfall.pseudonymKey``.

    Whoever knows the key can undo the pseudonyms.  Without the setting a random key is
    drawn, so nobody can, and those of separate runs do not match.
    """
    return spark.conf.get("spark.ashfall.pseudonymKey", None) or secrets.token_hex(32)


def personal_data_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with its personal data replaced, and how many values were."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark), count="n_private")
