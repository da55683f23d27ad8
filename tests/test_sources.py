import os

import pytest
from lendsight import config
from lendsight.sources import (ingest_csv, read_csv_extract, read_raw,
                               write_csv_extract)


def test_csv_ingest_enforces_the_declared_schema(spark, scratch):
    # Made-up rows for the test, with a blank and a padded status.
    path = os.path.join(scratch, "bureau_balance.csv")
    with open(path, "w") as f:
        f.write("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\n5001709,0,C\n5001709,-1,\n5001710,-2, X \n")
    df = ingest_csv(spark, path, "bureau_balance")
    assert df.schema == config.RAW_SCHEMAS["bureau_balance"]
    assert sorted(map(tuple, df.collect()), key=str) == sorted(
        [(5001709, 0, "C"), (5001709, -1, None), (5001710, -2, " X ")], key=str)


def test_csv_ingest_fails_on_a_type_drift(spark, scratch):
    # A deliberately corrupted key, made up for the test.
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write("SK_ID_BUREAU,MONTHS_BALANCE,STATUS\nnot-a-number,0,C\n")
    with pytest.raises(Exception):
        ingest_csv(spark, path, "bureau_balance").collect()


# Made-up statuses that quoting, trimming or line splitting could spoil.
TEXTS = [None, "", " ", " C ", "\t", "a,b", 'say "X"', '"', '""', "\\", 'a\\"', "two\nlines", "two\r\nlines", "\r", "\xa0", "NULL", "#", "é漢"]


def test_csv_files_give_back_every_value_whatever_their_columns_order(spark, scratch):
    schema = "SK_ID_BUREAU long, MONTHS_BALANCE int, STATUS string, AMOUNT double"
    amounts = [None, 0.1 + 0.2, -0.0, 1e300, 5e-324, float("nan"), float("inf"), 123456789.123456789]
    rows = [(2**62 + i, -i if i % 3 else None, text, amounts[i % 8]) for i, text in enumerate(TEXTS * 2)] * 2
    table = spark.createDataFrame(rows, schema)
    for part, order in enumerate((table.columns, table.columns[::-1], ["STATUS", "AMOUNT", "SK_ID_BUREAU", "MONTHS_BALANCE"])):
        of_part = table.where(f"SK_ID_BUREAU % 3 = {part}").select(*order)
        write_csv_extract(of_part.repartition(part + 1), f"{scratch}/csv/part{part}")
    back = read_csv_extract(spark, f"{scratch}/csv/*", table.schema)
    assert back.schema == table.schema
    assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))


def test_csv_faults_name_the_column(spark, scratch):
    # Deliberately corrupted files, made up for the test.
    faults = {
        "SK_ID_BUREAU,STATUS\n1,C\n": "bureau_balance: MONTHS_BALANCE is missing",
        "SK_ID_BUREAU,MONTHS_BALANCE,STATUS,X\n1,0,C,1\n": "X is not declared",
        "SK_ID_BUREAU,STATUS,MONTHS_BALANCE\n1,C,0.5\n": "MONTHS_BALANCE is not int: 0.5",
    }
    for number, (text, fault) in enumerate(faults.items()):
        with open(f"{scratch}/{number}.csv", "w") as out:
            out.write(text)
        with pytest.raises(Exception, match=fault):
            ingest_csv(spark, f"{scratch}/{number}.csv", "bureau_balance").collect()


def test_extracts_are_read_from_parquet_or_csv_and_changed_columns_are_named(spark, scratch):
    rows = spark.createDataFrame([(1, 0, "C"), (1, -1, None)], config.RAW_SCHEMAS["bureau_balance"])
    rows.write.option("header", True).csv(f"{scratch}/a/bureau_balance.csv")
    rows.write.parquet(f"{scratch}/b/bureau_balance.parquet")
    assert sorted(read_raw(spark, f"{scratch}/a", "bureau_balance").collect(), key=str) == sorted(
        read_raw(spark, f"{scratch}/b", "bureau_balance").collect(), key=str)
    changed = rows.withColumnRenamed("STATUS", "STATE").withColumn("MONTHS_BALANCE", rows.MONTHS_BALANCE.cast("string"))
    changed.write.parquet(f"{scratch}/c/bureau_balance.parquet")
    with pytest.raises(ValueError, match="STATUS is missing; STATE is not declared; MONTHS_BALANCE is string, not int"):
        read_raw(spark, f"{scratch}/c", "bureau_balance")
