import re

from corpus_rows import clashing, documents
from pyspark.sql import functions as F

from lendsight.llm import pseudonyms


def replaced(spark, *texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.text for r in pseudonyms.pseudonymize(docs, key).orderBy("doc_id").collect()]


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(digits[::2]) % 10 == -sum(sum(divmod(2 * d, 10)) for d in digits[1::2]) % 10


def test_values_keep_their_format_and_stay_linked(spark):
    # Made-up personal data.
    a, b = replaced(spark, "Card 4929 3483 8514 6306 of jo.é@mail.example.com, 10.1.2.3, +1 (487) 555-7209, 2024-02-29!",
                    "4929348385146306 10.1.2.3 487-555-7209 29.02.2024")
    card, name, address, phone, date = re.fullmatch(
        r"Card (\d{4} \d{4} \d{4} \d{4}) of (user\d+)@mail\.example\.com, ([\d.]+), \+1 (\(\d{3}\) \d{3}-\d{4}), (\d{4}-\d\d-\d\d)!", a).groups()
    assert luhn(card) and "4929 3483" not in card
    other = b.split()
    assert other[0] == card.replace(" ", "") and other[1] == address
    assert re.sub(r"\D", "", other[2]) == re.sub(r"\D", "", phone)
    assert other[3] == ".".join(reversed(date.split("-")))
    assert replaced(spark, "10.1.2.3", key="other") != [address]


def test_what_is_no_valid_value_stays(spark):
    texts = ["4929348385146307", "999.1.1.1 and 1.2.3.4.5", "2023-02-30", "version 4.0.", "", None, "12345"]
    assert replaced(spark, *texts) == texts


def test_dates_with_the_day_first_or_a_time_after_them_are_replaced(spark):
    # Made-up dates.
    day_first, month_first, timed, plain = replaced(spark, "25/12/1980", "12/25/1980", "1980-12-25T10:00", "1980-12-25")
    assert re.fullmatch(r"(1[3-9]|2\d|3[01])/(0\d|1[0-2])/\d{4}", day_first) and day_first != "25/12/1980"
    assert re.fullmatch(r"(0\d|1[0-2])/\d\d/\d{4}", month_first)
    assert timed == f"{plain}T10:00" and plain != "1980-12-25"
    dates = spark.range(366).selectExpr("date_format(date_add(DATE'1980-01-01', int(id)), 'dd/MM/yyyy') AS d").where("d > '13'")
    got = dates.select(pseudonyms.date_pseudonym(F.col("d"), "k").alias("d")).distinct()
    assert got.where("d > '13'").count() == dates.count()


def test_digits_are_permuted_one_to_one(spark):
    digits = F.lpad(F.col("id").cast("string"), 3, "0")
    got = spark.range(1000).select(pseudonyms.permute_digits(digits, "k").alias("d")).distinct()
    assert got.where("d RLIKE '^[0-9]{3}$'").count() == 1000


def test_other_columns_and_empty_tables(spark):
    docs = clashing(documents(spark), "found", "other")
    got = pseudonyms.pseudonymize(docs, "k")
    assert got.columns == [*docs.columns, "n_replaced"]
    assert got.where("found = 'own'").count() == docs.count()
    assert pseudonyms.pseudonymize(docs.limit(0), "k").count() == 0


def test_texts_of_endless_repetition_pass(spark):
    patterns = [".a", "@a.", "a@b.c.", "1.", "12-", "1234 ", "+1 ", "a.b@", "2020-01-01", "(123) "]
    texts = [pattern * (1_000_000 // len(pattern)) for pattern in patterns] + ["me@a" + ".a" * 500_000]
    got = replaced(spark, *texts)
    assert len(got) == len(texts) and got[-1].endswith(".a" * 500_000) and got[-1] != texts[-1]
