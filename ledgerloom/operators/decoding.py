"""Decode calldata from the signature text alone, without contract definitions.

Every operator expects ``function_name`` and ``input`` in lower case. Each takes an optional ``common`` table from
``common_signatures``. It changes no result: it lets the usual signatures be parsed once instead of once for each call.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions import arguments, signatures, words
from ledgerloom.functions.amounts import scale_by_power_of_ten
from ledgerloom.functions.calendar import month_label, utc_date
from ledgerloom.functions.columns import bind_once
from ledgerloom.functions.text import to_json_string
from ledgerloom.operators.registry import with_units

# The columns of a normalized call that decoding reads, beside its token and hash.
TRANSFER_COLUMNS = (
    "block_number",
    "block_hash",
    "epoch_s",
    "from_addr",
    "to_addr",
    "native_value",
    "input",
    "function_name",
)
CALL_COLUMNS = (*TRANSFER_COLUMNS, "method_id")

# These bound the broadcast of parsed signatures. Rarer and longer ones are parsed where they occur.
_MAX_COMMON_SIGNATURES = 1_000
_MAX_COMMON_SIGNATURE_LENGTH = 400


@dataclass(frozen=True)
class FieldNames:
    """The parameter names under which a call's sender, receiver and amount are sought, in order of preference."""

    sender: tuple[str, ...] = ("from",)
    receiver: tuple[str, ...] = ("to",)
    amount: tuple[str, ...] = ("value", "amount")


STANDARD_FIELD_NAMES = FieldNames()
EXTENDED_FIELD_NAMES = FieldNames(
    sender=("from", "_from", "sender"),
    receiver=("to", "_to", "recipient"),
    amount=("value", "amount", "_value"),
)


def count_signatures(bronze: DataFrame) -> DataFrame:
    """Each lower-cased ``signature`` with the ``row_count`` that bears it."""
    named = bronze.filter("function_name IS NOT NULL")
    return named.groupBy(F.lower("function_name").alias("signature")).agg(
        F.count("*").alias("row_count")
    )


def build_signature_catalog(bronze: DataFrame) -> DataFrame:
    """One row for each signature and parameter. A signature without parameters has one row at position -1."""
    parsed = count_signatures(bronze).withColumn(
        "params", signatures.parse_parameters("signature")
    )
    return parsed.withColumn("param", F.explode_outer("params")).selectExpr(
        "signature",
        "coalesce(param.pos, -1) AS pos",
        "param.param_type",
        "param.param_name",
        "size(params) AS param_count",
        "row_count",
    )


def get_common_signatures(bronze: DataFrame) -> DataFrame:
    """The most frequent signatures, found by reading that one column."""
    short = count_signatures(bronze).filter(
        F.length("signature") <= _MAX_COMMON_SIGNATURE_LENGTH
    )
    return (
        short.orderBy(F.desc("row_count"))
        .limit(_MAX_COMMON_SIGNATURES)
        .selectExpr("signature AS function_name")
    )


def explode_call_arguments(
    calls: DataFrame, common: DataFrame | None = None
) -> DataFrame:
    """One row for each call and parameter, with ``pos``, ``param_type``, ``param_name``, ``kind`` and ``word``."""
    described = _with_signature_layout(
        calls.filter(arguments.has_selector()), common, signatures.parse_parameters()
    )
    # An outer generator, so that no test for an empty list is pushed down to parse the signature a second time.
    params = described.selectExpr("* EXCEPT (layout)", "inline_outer(layout)").filter(
        "pos IS NOT NULL"
    )
    return params.withColumn("word", words.word_at("input", F.col("pos")))


def decode_arguments(args: DataFrame) -> DataFrame:
    """Read each word as ``arg_value``, and change the ``kind`` of those that are short or invalid."""
    word, kind = F.col("word"), F.col("kind")
    checked = args.withColumn("kind", arguments.resolve_argument_kind(word, kind))
    return checked.withColumn("arg_value", arguments.decode_argument_text(word, kind))


def with_decoded_params(calls: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """Add all arguments as the JSON object ``decoded_params``. A repeated name keeps its first place and last value."""
    return (
        _with_signature_layout(calls, common, _json_members())
        .withColumn("decoded_params", _json_object())
        .drop("layout")
    )


def extract_fields(
    calls: DataFrame,
    names: FieldNames = STANDARD_FIELD_NAMES,
    common: DataFrame | None = None,
) -> DataFrame:
    """Add ``decoded_from``, ``decoded_to``, ``amount_word`` and the call's ``flaw``; each is null where there is none.

    Only the few wanted words are read. One that is cut or unreadable counts as missing, and the next name is tried.
    """
    return (
        _with_signature_layout(calls, common, _field_slots(names))
        .withColumns(_field_values(names))
        .drop("layout")
    )


def resolve_parties(calls: DataFrame) -> DataFrame:
    """Name the signer ``caller``, and let a decoded sender and receiver replace the signer and the contract."""
    return calls.withColumnRenamed("from_addr", "caller").withColumns(
        {
            "from_addr": F.coalesce("decoded_from", "caller"),
            "to_addr": F.coalesce("decoded_to", "to_addr"),
        }
    )


def scale_amounts(calls: DataFrame, tokens: DataFrame) -> DataFrame:
    """Add ``value`` in whole tokens and ``amount_raw`` in base units, which is null from 10^38 up.

    A call without a decoded amount is taken to move as many whole tokens as its native value says.
    """
    word = F.col("amount_word")
    native_raw = scale_by_power_of_ten(F.col("native_value"), F.col("decimals"))
    exact = with_units(calls, tokens).withColumn(
        "amount_raw",
        F.when(word.isNull(), native_raw).otherwise(words.to_decimal(word)),
    )
    decoded = F.coalesce(
        F.col("amount_raw").cast("double"), words.to_double(word)
    ) / F.col("unit")
    value = F.coalesce(
        F.when(word.isNotNull(), decoded), F.expr("double(native_value)")
    )
    return exact.withColumn("value", value).drop("decimals", "unit")


def decode_calls(
    calls: DataFrame,
    tokens: DataFrame,
    names: FieldNames = STANDARD_FIELD_NAMES,
    common: DataFrame | None = None,
) -> DataFrame:
    """Give the transfers among normalized calls their real parties and amount, and a ``decode_status``.

    Any other call keeps its signer, its contract and its native value, whatever its parameters are named.
    """
    fields = ("decoded_from", "decoded_to", "amount_word", "flaw")
    is_transfer = signatures.is_transfer()
    extracted = extract_fields(calls, names, common).withColumns(
        {field: F.when(is_transfer, F.col(field)) for field in fields}
    )
    status = """CASE WHEN flaw IS NOT NULL THEN flaw
                     WHEN amount_raw IS NULL THEN 'overflow'
                     WHEN decoded_to IS NULL OR amount_word IS NULL THEN 'fallback'
                     ELSE 'ok' END"""
    decoded = scale_amounts(resolve_parties(extracted), tokens)
    return decoded.withColumns(
        {"decode_status": F.expr(status), "month": month_label(utc_date())}
    ).drop(*fields)


def filter_transfers(decoded: DataFrame) -> DataFrame:
    """The decoded calls that are transfers, as rows of the silver table."""
    return decoded.filter(signatures.is_transfer()).select(*schemas.SILVER_TRANSFERS)


def other_calls(calls: DataFrame, common: DataFrame | None = None) -> DataFrame:
    """The normalized or decoded calls that are not transfers, unnamed ones included, as rows of the silver table."""
    others = with_decoded_params(calls.filter(~signatures.is_transfer()), common)
    added = {
        "caller": F.col("from_addr"),
        "value": F.expr("double(native_value)"),
        "month": month_label(utc_date()),
    }
    return others.withColumns(added).select(*schemas.OTHER_CALLS)


def compare_field_names(
    calls: DataFrame,
    tokens: DataFrame,
    names: FieldNames,
    common: DataFrame | None = None,
) -> DataFrame:
    """The transfers as decoded with other parameter names, and whether that ``changed`` a party or the amount."""
    original = F.struct(*calls.columns).alias("original")
    outcome = F.struct("from_addr", "to_addr", "amount_raw")
    standard = decode_calls(
        calls.filter(signatures.is_transfer()).select("*", original),
        tokens,
        common=common,
    )
    again = decode_calls(
        standard.select("original.*", outcome.alias("standard")), tokens, names, common
    )
    return again.select(
        *schemas.SILVER_TRANSFERS, (outcome != F.col("standard")).alias("changed")
    )


def _with_signature_layout(
    calls: DataFrame, common: DataFrame | None, layout: Column
) -> DataFrame:
    """Add ``layout``, an expression of ``function_name`` alone. The calls are never shuffled by their signature."""
    if common is None:
        return calls.withColumn("layout", layout)
    known = F.broadcast(common.withColumn("layout", layout))
    return calls.join(known, "function_name", "left").withColumn(
        "layout", F.coalesce("layout", layout)
    )


# The expressions below take hundreds of calls to the JVM to build, and are immutable, so each is built only once.


@cache
def _field_slots(names: FieldNames) -> Column:
    """A layout: where a signature keeps each field, which of its words must be numbers, and how many it has."""

    def slots(params: Column) -> Column:
        return F.struct(
            signatures.find_parameter_slots(params, names.sender, "address").alias(
                "sender"
            ),
            signatures.find_parameter_slots(params, names.receiver, "address").alias(
                "receiver"
            ),
            signatures.find_parameter_slots(params, names.amount, "integer").alias(
                "amount"
            ),
            F.filter(
                params, lambda param: param["kind"].isin(*arguments.NUMERIC_KINDS)
            )["pos"].alias("numeric"),
            F.size(params).alias("size"),
        )

    return bind_once(signatures.parse_parameters(), slots)


@cache
def _field_values(names: FieldNames) -> dict[str, Column]:
    """What a call's input holds in the slots of ``_field_slots``."""

    def first_word(field: str, usable: Callable[[Column], Column]) -> Column:
        tries = range(len(getattr(names, field)))
        candidates = (
            words.word_at("input", F.expr(f"get(layout.{field}, {index})"))
            for index in tries
        )
        return F.coalesce(*(F.when(usable(word), word) for word in candidates))

    is_cut = (
        F.length("input")
        < F.col("layout.size") * words.WORD_LENGTH + words.SELECTOR_LENGTH
    )
    is_garbled = F.exists(
        "layout.numeric", lambda slot: ~words.is_number(words.word_at("input", slot))
    )
    return {
        "decoded_from": words.to_address(first_word("sender", words.is_complete)),
        "decoded_to": words.to_address(first_word("receiver", words.is_complete)),
        "amount_word": first_word("amount", words.is_number),
        "flaw": F.when(
            arguments.has_selector(),
            F.when(is_cut, "short").when(is_garbled, "invalid"),
        ),
    }


@cache
def _json_members() -> Column:
    """A layout: the parameters that count, each with its name as a JSON ``key``."""

    def members(params: Column) -> Column:
        def member(name: Column) -> Column:
            return signatures.find_last_parameter(params, name).withField(
                "key", to_json_string(name)
            )

        return F.transform(F.array_distinct(params["param_name"]), member)

    return bind_once(signatures.parse_parameters(), members)


@cache
def _json_object() -> Column:
    """A call's arguments for the members of ``_json_members``, as JSON text."""

    def pair(member: Column) -> Column:
        value = bind_once(
            words.word_at("input", member["pos"]),
            lambda word: arguments.decode_argument_json(word, member["kind"]),
        )
        return F.concat(member["key"], F.lit(": "), value)

    pairs = F.when(
        arguments.has_selector(), F.array_join(F.transform("layout", pair), ", ")
    ).otherwise("")
    return F.concat(F.lit("{"), pairs, F.lit("}"))
