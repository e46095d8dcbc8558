"""Test sources, output folders, scratch tables and delimited files."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from hearthbook.maintenance.load import house_file_load
from hearthbook.maintenance.text_files import database_text_restore
from hearthbook.plans.listings import directory_rows
from hearthbook.schema import CLAIM, CODE_LIST, PAYMENT
from hearthbook.sources.book import SourceCatalog
from hearthbook.sources.delimited import read_delimited, write_delimited
from hearthbook.sources.storage import (
    Folder,
    prepare_job_folder,
    materialise,
    scratch_space,
    get_shared_folder,
    run_concurrently,
)
from tests.support import (
    create_df,
    collect_sorted_rows,
    stored,
    write_source_tables,
    write_rows,
)


def test_dataframes_are_conformed_to_declared_schema(spark):
    catalog = SourceCatalog(
        spark,
        {
            "claim_history": create_df(
                spark, [("2024-05-01", 7)], claim_date="string", claim_id="int"
            )
        },
    )
    assert catalog["claim_history"].dtypes == list(CLAIM.columns.items())
    assert collect_sorted_rows(catalog["claim_history"]) == [
        (7, None, None, date(2024, 5, 1), None)
    ]


def test_standalone_table_overrides_embedded_table(spark):
    houses_df = create_df(
        spark,
        [(1, ["alarm", None])],
        house_id="bigint",
        security_systems="array<string>",
    )
    systems_df = create_df(
        spark, [(1, "gate")], house_id="bigint", system_type="string"
    )
    assert collect_sorted_rows(
        SourceCatalog(spark, {"house_info": houses_df})["security_system"]
    ) == [(1, "alarm")]
    assert collect_sorted_rows(
        SourceCatalog(spark, {"house_info": houses_df, "security_system": systems_df})[
            "security_system"
        ]
    ) == [(1, "gate")]


def test_email_directory_is_read_from_catalog_or_path(spark, tmp_path):
    # The email address is synthetic test data.
    emails_df = create_df(
        spark, [(4, "a@example.test")], entity_id="int", email_address="string"
    )
    emails_df.createOrReplaceTempView("crm_mail")
    emails_df.write.parquet(str(tmp_path / "mail"))
    for directory in ("crm_mail", str(tmp_path / "mail")):
        assert collect_sorted_rows(directory_rows(spark, {}, directory=directory)) == [
            (4, "a@example.test")
        ]


def test_table_write_is_atomic_and_does_not_overwrite(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    with pytest.raises(SparkRuntimeException):
        folder.write(
            "numbers", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert not folder.has("numbers")
    assert folder.write("numbers", spark.range(2)).count() == 2
    assert folder.write("numbers", spark.range(5)).count() == 2


def test_output_folder_is_reusable_only_for_same_job_and_input(spark, tmp_path):
    for _ in range(2):
        prepare_job_folder(spark, tmp_path / "out", "quotes", "january")
    with pytest.raises(FileExistsError):
        prepare_job_folder(spark, tmp_path / "out", "quotes", "february")
    with pytest.raises(FileExistsError):
        prepare_job_folder(spark, tmp_path, "quotes", "january")


def test_output_folder_is_rejected_when_input_data_changes(spark, tmp_path):
    source = write_source_tables(tmp_path / "in", claim_history=[(1,)])
    claims_path = tmp_path / "in" / "claim_history.parquet"

    def read_claims(condition="claim_id > 0"):
        return {"claim_history": spark.read.parquet(str(claims_path)).filter(condition)}

    def is_accepted(folder_name, job_input):
        try:
            return bool(
                prepare_job_folder(spark, tmp_path / folder_name, "quotes", job_input)
            )
        except FileExistsError:
            return False

    assert [
        is_accepted("by_path", source) and is_accepted("by_frame", read_claims())
        for _ in range(2)
    ] == [True, True]
    assert not is_accepted("by_frame", read_claims("claim_id > 1"))
    assert [
        is_accepted("in_memory", create_df(spark, [(1,)], claim_id="bigint"))
        for _ in range(2)
    ] == [True, False]
    write_rows(claims_path, CLAIM, [(1,), (2,)])
    assert not is_accepted("by_path", source) and not is_accepted(
        "by_frame", read_claims()
    )


def test_first_source_with_table_determines_its_rows_and_duplicate_flag(spark):
    old_df, new_df = (
        create_df(spark, [(claim_id,)], claim_id="bigint") for claim_id in (1, 2)
    )
    catalog = SourceCatalog(
        spark,
        [
            {"payment": new_df},
            {"payment": old_df, "claim_history": old_df, "load_summary": old_df},
        ],
    )
    assert [
        catalog[name].first().claim_id for name in ("payment", "claim_history")
    ] == [2, 1]
    assert catalog.may_hold_copies(PAYMENT) and not catalog.may_hold_copies(CLAIM)


def test_selected_tables_are_restored_from_csv_and_readable_as_source(spark, tmp_path):
    # The last line is intentionally malformed.
    csv_by_table = {
        "coverage_options": "coverage_id,coverage_name\n1,Roof",
        "customer_source": "customer_source_id,source_name\n2,Flyer\nx,y",
    }
    for name, text in csv_by_table.items():
        (tmp_path / "text" / name).mkdir(parents=True)
        (tmp_path / "text" / name / "rows.csv").write_text(text)
    totals_df = database_text_restore(
        spark,
        {},
        tmp_path / "out",
        files=str(tmp_path / "text"),
        tables=list(csv_by_table),
    )
    assert ("customer_source", "source_name", 1, 0, 1, 5) in collect_sorted_rows(
        totals_df
    ) and totals_df.count() == 4
    assert collect_sorted_rows(
        SourceCatalog(spark, tmp_path / "out")[CODE_LIST.name]
    ) == [(1, "coverage", "Roof"), (2, "source", "Flyer")]
    assert stored(tmp_path / "out", "customer_source_unfit", "unfit_line") == [("x,y",)]


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_file_path(materialise(spark.range(1)))
    with scratch_space(spark):
        inner_path = get_file_path(
            *run_concurrently(spark, materialise, [spark.range(1)])
        )
        assert inner_path.exists() and inner_path.is_relative_to(
            urlparse(get_shared_folder(spark)).path
        )
    assert outer_path.exists() and not inner_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


@given(
    st.lists(
        st.none() | st.text('\\Nn0r"\n\r\0, \t#é𝄞\ufeff\u2028', max_size=6),
        min_size=30,
        max_size=30,
    )
)
@example([None, "", " ", '""', "\\N", "\\\\n", "a\r\nb", "\\", ",", "x" * 100_000])
def test_delimited_files_round_trip_arbitrary_text(spark, tmp_path_factory, texts):
    columns = {"id": "int", "text": "string", "booked": "timestamp_ntz"}
    rows = [
        (position, text, datetime(2018, 11, 4, 0, 30, 0, 1))
        for position, text in enumerate(texts)
    ]
    path = str(tmp_path_factory.mktemp("csv") / "files")
    write_delimited(create_df(spark, rows, **columns), path)
    assert collect_sorted_rows(read_delimited(spark, path, columns)) == [
        (*row, None) for row in rows
    ]


def test_malformed_lines_are_reported_and_not_loaded(spark, tmp_path):
    header = (
        "house_id,build_year,renovated_year,floors,house_area,replacement_cost,construction_type,"
        "address_id,condition_level,main_road_distance,fire_station_distance,river_distance"
    )
    # These lines are intentionally malformed.
    malformed_lines = [
        "2,soon,,1,90,1,oak,1,1,1,1,1",
        "3,1990",
        "4,1990,,1,90,1,oak,1,1,1,1,1,surplus",
    ]
    (tmp_path / "houses.csv").write_text(
        "\n".join([header, '1,1990,,1,90,0.0001," a,b",1,1,1,1,1', *malformed_lines])
    )
    loaded_df = house_file_load(
        spark, {}, tmp_path / "out", files=str(tmp_path / "houses.csv")
    )
    assert collect_sorted_rows(
        loaded_df.select(
            "house_id", "renovated_year", "replacement_cost", "construction_type"
        )
    ) == [(1, None, Decimal("0.0001"), " a,b")]
    rejected_rows = stored(tmp_path / "out", "house_info_unfit", "unfit_line", "file")
    assert [(line, Path(file).name) for line, file in rejected_rows] == [
        (line, "houses.csv") for line in malformed_lines
    ]
