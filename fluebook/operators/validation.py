"""Data contracts for the three input feeds, and validation of a feed against its contract.

A feed is a DataFrame of string columns plus two metadata columns: ``line_no``, unique and
increasing in input order, and ``source_file``.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from fluebook.errors import MissingColumns
from fluebook.functions.cells import as_string, is_missing, parse_as
from fluebook.functions.text import row_as_json
from fluebook.operators.dedupe import flag_duplicates
from fluebook.operators.parsing import (
    get_parsed_column,
    replace_with_parsed,
    with_parsed,
)
from fluebook.tables import ALLOWANCES, EMISSIONS, INSTALLATIONS, Table, source_table

# The countries in the trading system: the 27 EU members, then Norway, Iceland and Liechtenstein.
ACCEPTED_COUNTRIES = (
    "AT BE BG HR CY CZ DK EE FI FR DE GR HU IE IT LV LT LU MT NL PL PT RO SK SI ES SE NO IS LI"
).split()
# "EU" followed by six or more digits.
INSTALLATION_ID_PATTERN = r"\AEU[0-9]{6,}\z"
# The first trading year, and the latest year accepted in a feed.
FIRST_YEAR, LAST_YEAR = 2005, 2100


@dataclass(frozen=True)
class Rule:
    """A named predicate on a column's parsed value."""

    check_name: str
    holds: Callable[[Column], Column]


def matches(pattern: str) -> Rule:
    return Rule("pattern", lambda value: value.rlike(pattern))


def one_of(accepted: Sequence[str]) -> Rule:
    return Rule("accepted_values", lambda value: value.isin(*accepted))


def between(min_value: float, max_value: float) -> Rule:
    return Rule("range", lambda value: value.between(min_value, max_value))


def at_least(min_value: float) -> Rule:
    return Rule("range", lambda value: value >= min_value)


@dataclass(frozen=True)
class _Check:
    """A single check on a column. ``fails`` is never null."""

    column: str
    name: str
    fails: Column

    def labelled(self, **fields: Column) -> Column:
        return struct(
            lit(self.column).alias("column_name"),
            lit(self.name).alias("check_name"),
            *(value.alias(name) for name, value in fields.items()),
        )


@dataclass(frozen=True)
class FeedContract:
    """A feed's schema and validation rules. Types and not-null constraints come from ``table``.

    Validation and loading differ in two ways. A duplicate in the ``unique`` column fails
    validation, while a load keeps the last row. Validation accepts any string in the
    ``typed_on_load`` columns, while a load has to parse them.
    """

    table: Table
    rules: Mapping[str, Rule]
    unique: str | None = None
    typed_on_load: tuple[str, ...] = ()

    @property
    def types(self) -> Mapping[str, str]:
        """The storage type of each feed column, excluding lineage columns."""
        return self.table.without_lineage().columns

    @property
    def validated_types(self) -> Mapping[str, str]:
        """The types used for validation: ``types``, with ``typed_on_load`` columns as strings."""
        return {**self.types, **dict.fromkeys(self.typed_on_load, "string")}

    def failures(self, feed: DataFrame) -> DataFrame:
        """List failed checks: ``line_no``, ``column_name``, ``check_name``, ``failure_value``."""
        df, checks = self._validated(feed)
        null_string = lit(None).cast("string")
        check_results = [
            check.labelled(
                failure_value=(
                    null_string if check.name == "not_null" else as_string(check.column)
                ),
                failed=check.fails,
            )
            for check in checks
        ]
        failed_rows = df.filter(_any_fails(checks))
        exploded = failed_rows.select("line_no", inline(array(*check_results)))
        return exploded.filter("failed").drop("failed")

    def tally_files(self, feed: DataFrame) -> DataFrame:
        """Aggregate ``row_count``, ``failed_rows`` and ``failures`` per ``source_file``.

        An additional ``by_check`` column holds the failure count for each column and check.
        """
        df, checks = self._validated(feed)
        counts = [count_if(check.fails) for check in checks]
        by_check = (
            check.labelled(failures=n) for check, n in zip(checks, counts, strict=True)
        )
        return df.groupBy("source_file").agg(
            count("*").alias("row_count"),
            count_if(_any_fails(checks)).alias("failed_rows"),
            reduce(add, counts).alias("failures"),
            array(*by_check).alias("by_check"),
        )

    def coerce(self, feed: DataFrame) -> DataFrame:
        """Cast columns to ``validated_types`` without dropping any rows."""
        return replace_with_parsed(
            with_parsed(self._complete(feed), self.validated_types)
        )

    def loadable(
        self, feed: DataFrame, observation: Observation | None = None
    ) -> DataFrame:
        """Return the valid rows, cast to their storage types. Extra columns pass through.

        If given, ``observation`` records the rejected row count as the ``unloadable`` metric.
        """
        is_invalid, _ = self._unsound_and_why
        df = with_parsed(self._complete(feed), self.types)
        if observation:
            df = df.observe(observation, count_if(is_invalid).alias("unloadable"))
        return replace_with_parsed(df.filter(~is_invalid))

    def unloadable(self, feed: DataFrame) -> DataFrame:
        """Return rejected rows as a JSON ``payload`` and an ``error`` like ``year: range; ...``."""
        is_invalid, error = self._unsound_and_why
        df = with_parsed(self._complete(feed), self.types).filter(is_invalid)
        return df.select(
            row_as_json(feed.columns).alias("payload"), error.alias("error")
        )

    @cached_property
    def _unsound_and_why(self) -> tuple[Column, Column]:
        checks = self._checks(self.types)
        reasons = (
            when(check.fails, f"{check.column}: {check.name}") for check in checks
        )
        return _any_fails(checks), concat_ws("; ", *reasons)

    def _complete(self, feed: DataFrame) -> DataFrame:
        missing_columns = [
            name for name in ("line_no", *self.types) if name not in feed.columns
        ]
        if missing_columns:
            raise MissingColumns(
                f"the {self.table.name} feed lacks {', '.join(missing_columns)}"
            )
        return feed

    def _validated(self, feed: DataFrame) -> tuple[DataFrame, list[_Check]]:
        df = self._complete(feed)
        checks = self._checks(self.validated_types)
        if self.unique:
            df = flag_duplicates(df, parse_as(self.unique, "string"), "_repeated")
            checks.append(_Check(self.unique, "unique", col("_repeated")))
        return with_parsed(df, self.validated_types), checks

    def _checks(self, types: Mapping[str, str]) -> list[_Check]:
        """Build the not-null, type and rule checks. A value can fail at most one of them."""
        checks = []
        for column, data_type in types.items():
            value = get_parsed_column(column)
            is_null = isnull(value)
            missing = is_null if data_type == "string" else is_null & is_missing(column)
            if column not in self.table.nullable:
                checks.append(_Check(column, "not_null", missing))
            if data_type != "string":
                checks.append(_Check(column, "type", is_null & ~missing))
            if rule := self.rules.get(column):
                checks.append(
                    _Check(column, rule.check_name, ~(is_null | rule.holds(value)))
                )
        return checks


def _any_fails(checks: Iterable[_Check]) -> Column:
    return reduce(or_, (check.fails for check in checks))


INSTALLATION_CONTRACT = FeedContract(
    INSTALLATIONS,
    {
        "installation_id": matches(INSTALLATION_ID_PATTERN),
        "country_code": one_of(ACCEPTED_COUNTRIES),
        "latitude": between(-90, 90),
        "longitude": between(-180, 180),
    },
    unique="installation_id",
)

EMISSION_CONTRACT = FeedContract(
    EMISSIONS,
    {
        "installation_id": matches(INSTALLATION_ID_PATTERN),
        "year": between(FIRST_YEAR, LAST_YEAR),
        "verified_tonnes": at_least(0),
    },
    typed_on_load=("reporting_date",),
)

ALLOWANCE_CONTRACT = FeedContract(
    ALLOWANCES,
    {
        "installation_id": matches(INSTALLATION_ID_PATTERN),
        "year": between(FIRST_YEAR, LAST_YEAR),
        "allocated_tonnes": at_least(0),
        "surrendered_tonnes": at_least(0),
    },
)

_CONTRACTS = {
    c.table: c for c in (INSTALLATION_CONTRACT, EMISSION_CONTRACT, ALLOWANCE_CONTRACT)
}


def get_contract(name: str) -> FeedContract:
    """Return the contract for source table ``name``, or raise ``ValueError`` if it is unknown."""
    return _CONTRACTS[source_table(name)]
