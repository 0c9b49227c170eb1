"""Tests that CSV field parsing round-trips the output of Python's CSV writer."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallygate.functions.csv_fields import split_fields, unquote
from tallygate.schemas import STRING, build_schema
from tests.building import make_df

RECORDS_STRATEGY = st.lists(
    st.lists(st.text('",a é\\', max_size=5), min_size=1, max_size=5), max_size=40
)


def _split(spark, *lines: str) -> list[list[str]]:
    lines_df = make_df(
        spark, build_schema(line=STRING), *({"line": line} for line in lines)
    )
    fields = F.transform(split_fields(F.col("line")), unquote)
    return [row[0] for row in lines_df.select(fields).collect()]


@settings(max_examples=30, deadline=None, database=None)
@given(
    records=RECORDS_STRATEGY,
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_fields_round_trip(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert _split(spark, *buffer.getvalue().splitlines()) == records


def test_long_quoted_field_is_not_truncated(spark):
    assert _split(spark, '1,"' + 'a,""' * 200_000 + '",') == [
        ["1", 'a,"' * 200_000, ""]
    ]
