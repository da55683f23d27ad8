"""Declared schemas, key columns and per-table cleaning rules.

Everything the jobs need to know about the seven lending extracts lives here,
so operators stay generic and take column names as arguments.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw tables in the order the jobs process and report them.
RAW_TABLES = (
    "application",
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)

# Identifier columns: never filled, never dropped as sparse.
KEY_COLUMNS = (
    "SK_ID_CURR",
    "SK_ID_BUREAU",
    "SK_ID_PREV",
    "SK_ID_CREDIT_CARD",
    "SK_ID_INSTALMENT",
    "SK_ID_POS_CASH",
)

# "No date" placeholder used in the day and month offset columns.
DAY_PLACEHOLDER = 365243
# Bureau credit sum of exactly one billion is a placeholder, not an amount.
CREDIT_SUM_PLACEHOLDER = 1_000_000_000.0
# A column at or above this NULL share (percent) is sparse and gets dropped.
SPARSE_THRESHOLD = 50.0
# Relative rank accuracy of quantile sketches: 1 / FILL_QUANTILE_ACCURACY of the
# row count, with a sketch whose size does not grow with the data. Up to that many
# values it is exact; the median fills of larger columns are ranked exactly.
FILL_QUANTILE_ACCURACY = 100_000

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


# Declared column names and types of the raw extracts, in stored order.
RAW_SCHEMAS = {
    "application": _schema(
        "SK_ID_CURR bigint, TARGET int, NAME_CONTRACT_TYPE string, CODE_GENDER string,"
        " FLAG_OWN_CAR string, FLAG_OWN_REALTY string, CNT_CHILDREN int,"
        " AMT_INCOME_TOTAL double, AMT_CREDIT double, AMT_ANNUITY double,"
        " AMT_GOODS_PRICE double, NAME_TYPE_SUITE string, NAME_INCOME_TYPE string,"
        " NAME_EDUCATION_TYPE string, NAME_FAMILY_STATUS string, NAME_HOUSING_TYPE string,"
        " REGION_POPULATION_RELATIVE double, DAYS_BIRTH int, DAYS_EMPLOYED int,"
        " DAYS_REGISTRATION int, DAYS_ID_PUBLISH int, OWN_CAR_AGE double, FLAG_MOBIL int,"
        " FLAG_EMP_PHONE int, FLAG_WORK_PHONE int, FLAG_PHONE int, FLAG_EMAIL int,"
        " OCCUPATION_TYPE string, CNT_FAM_MEMBERS double, REGION_RATING_CLIENT int,"
        " REGION_RATING_CLIENT_W_CITY int, WEEKDAY_APPR_PROCESS_START string,"
        " HOUR_APPR_PROCESS_START int, ORGANIZATION_TYPE string, EXT_SOURCE_1 double,"
        " EXT_SOURCE_2 double, EXT_SOURCE_3 double, APARTMENTS_AVG double,"
        " YEARS_BUILD_AVG double, TOTALAREA_MODE double, DAYS_LAST_PHONE_CHANGE int,"
        " AMT_REQ_CREDIT_BUREAU_YEAR double"
    ),
    "bureau": _schema(
        "SK_ID_CURR bigint, SK_ID_BUREAU bigint, CREDIT_ACTIVE string, CREDIT_CURRENCY string,"
        " DAYS_CREDIT int, CREDIT_DAY_OVERDUE int, DAYS_CREDIT_ENDDATE int,"
        " DAYS_ENDDATE_FACT int, AMT_CREDIT_MAX_OVERDUE double, CNT_CREDIT_PROLONG int,"
        " AMT_CREDIT_SUM double, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM_LIMIT double,"
        " AMT_CREDIT_SUM_OVERDUE double, CREDIT_TYPE string, DAYS_CREDIT_UPDATE int,"
        " AMT_ANNUITY double"
    ),
    "bureau_balance": _schema("SK_ID_BUREAU bigint, MONTHS_BALANCE int, STATUS string"),
    "previous_application": _schema(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NAME_CONTRACT_TYPE string, AMT_ANNUITY double,"
        " AMT_APPLICATION double, AMT_CREDIT double, AMT_DOWN_PAYMENT double,"
        " AMT_GOODS_PRICE double, WEEKDAY_APPR_PROCESS_START string,"
        " HOUR_APPR_PROCESS_START int, FLAG_LAST_APPL_PER_CONTRACT string,"
        " NFLAG_LAST_APPL_IN_DAY int, RATE_DOWN_PAYMENT double,"
        " RATE_INTEREST_PRIMARY double, NAME_CASH_LOAN_PURPOSE string,"
        " NAME_CONTRACT_STATUS string, DAYS_DECISION int, NAME_PAYMENT_TYPE string,"
        " CODE_REJECT_REASON string, NAME_CLIENT_TYPE string, NAME_GOODS_CATEGORY string,"
        " NAME_PORTFOLIO string, CHANNEL_TYPE string, SELLERPLACE_AREA int,"
        " CNT_PAYMENT double, NAME_YIELD_GROUP string, DAYS_FIRST_DRAWING int,"
        " DAYS_FIRST_DUE int, DAYS_LAST_DUE_1ST_VERSION int, DAYS_LAST_DUE int,"
        " DAYS_TERMINATION int, NFLAG_INSURED_ON_APPROVAL double"
    ),
    "pos_cash_balance": _schema(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, CNT_INSTALMENT double,"
        " CNT_INSTALMENT_FUTURE double, NAME_CONTRACT_STATUS string, SK_DPD int,"
        " SK_DPD_DEF int"
    ),
    "credit_card_balance": _schema(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, MONTHS_BALANCE int, AMT_BALANCE double,"
        " AMT_CREDIT_LIMIT_ACTUAL double, AMT_DRAWINGS_ATM_CURRENT double,"
        " AMT_DRAWINGS_CURRENT double, AMT_DRAWINGS_OTHER_CURRENT double,"
        " AMT_DRAWINGS_POS_CURRENT double, AMT_INST_MIN_REGULARITY double,"
        " AMT_PAYMENT_CURRENT double, AMT_PAYMENT_TOTAL_CURRENT double,"
        " AMT_RECEIVABLE_PRINCIPAL double, AMT_RECIVABLE double, AMT_TOTAL_RECEIVABLE double,"
        " CNT_DRAWINGS_ATM_CURRENT double, CNT_DRAWINGS_CURRENT int,"
        " CNT_DRAWINGS_OTHER_CURRENT double, CNT_DRAWINGS_POS_CURRENT double,"
        " CNT_INSTALMENT_MATURE_CUM double, NAME_CONTRACT_STATUS string, SK_DPD int,"
        " SK_DPD_DEF int"
    ),
    "installments_payments": _schema(
        "SK_ID_PREV bigint, SK_ID_CURR bigint, NUM_INSTALMENT_VERSION double,"
        " NUM_INSTALMENT_NUMBER int, DAYS_INSTALMENT int, DAYS_ENTRY_PAYMENT int,"
        " AMT_INSTALMENT double, AMT_PAYMENT double"
    ),
}


@dataclass(frozen=True)
class CleaningRules:
    """What the silver cleaning does to one raw table, beyond the generic steps."""

    keys: tuple[str, ...]
    # Counts and flags stored as doubles, cast to int (truncating).
    count_columns: tuple[str, ...] = ()
    # Offsets whose placeholder becomes NULL before taking the magnitude.
    offset_columns: tuple[str, ...] = ()
    # Amounts that are invalid when negative.
    non_negative_amounts: tuple[str, ...] = ()
    # Amount columns whose exact placeholder value becomes NULL.
    placeholder_amounts: tuple[str, ...] = ()
    # Whether string columns get their whitespace normalised.
    normalize_text: bool = True
    # Columns later steps rely on; the job fails if one would be dropped as sparse.
    required: tuple[str, ...] = field(default_factory=tuple)


CLEANING_RULES = {
    "application": CleaningRules(
        keys=("SK_ID_CURR",),
        count_columns=("CNT_FAM_MEMBERS",),
        offset_columns=(
            "DAYS_BIRTH",
            "DAYS_EMPLOYED",
            "DAYS_REGISTRATION",
            "DAYS_ID_PUBLISH",
            "DAYS_LAST_PHONE_CHANGE",
        ),
        required=(
            "SK_ID_CURR", "TARGET", "NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR",
            "FLAG_OWN_REALTY", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT",
            "AMT_ANNUITY", "AMT_GOODS_PRICE", "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE",
            "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
            "ORGANIZATION_TYPE", "CNT_FAM_MEMBERS", "REGION_POPULATION_RELATIVE",
            "REGION_RATING_CLIENT", "REGION_RATING_CLIENT_W_CITY", "EXT_SOURCE_2",
            "EXT_SOURCE_3", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION",
            "DAYS_ID_PUBLISH", "DAYS_LAST_PHONE_CHANGE",
        ),
    ),
    "bureau": CleaningRules(
        keys=("SK_ID_CURR", "SK_ID_BUREAU"),
        offset_columns=(
            "DAYS_CREDIT",
            "DAYS_CREDIT_ENDDATE",
            "DAYS_ENDDATE_FACT",
            "DAYS_CREDIT_UPDATE",
        ),
        non_negative_amounts=("AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT"),
        placeholder_amounts=("AMT_CREDIT_SUM",),
        required=(
            "SK_ID_CURR", "SK_ID_BUREAU", "CREDIT_ACTIVE", "CREDIT_TYPE", "DAYS_CREDIT",
            "CREDIT_DAY_OVERDUE", "DAYS_CREDIT_ENDDATE", "DAYS_CREDIT_UPDATE",
            "AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_LIMIT",
            "AMT_CREDIT_SUM_OVERDUE",
        ),
    ),
    "bureau_balance": CleaningRules(
        keys=("SK_ID_BUREAU",),
        offset_columns=("MONTHS_BALANCE",),
        required=("SK_ID_BUREAU", "MONTHS_BALANCE", "STATUS"),
    ),
    "previous_application": CleaningRules(
        keys=("SK_ID_PREV", "SK_ID_CURR"),
        count_columns=("CNT_PAYMENT", "NFLAG_INSURED_ON_APPROVAL"),
        offset_columns=(
            "DAYS_DECISION",
            "DAYS_FIRST_DRAWING",
            "DAYS_FIRST_DUE",
            "DAYS_LAST_DUE_1ST_VERSION",
            "DAYS_LAST_DUE",
            "DAYS_TERMINATION",
        ),
        required=(
            "SK_ID_PREV", "SK_ID_CURR", "NAME_CONTRACT_TYPE", "NAME_CONTRACT_STATUS",
            "AMT_ANNUITY", "AMT_APPLICATION", "AMT_CREDIT", "AMT_GOODS_PRICE",
            "CNT_PAYMENT", "NFLAG_INSURED_ON_APPROVAL", "DAYS_DECISION",
            "DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION",
            "DAYS_LAST_DUE", "DAYS_TERMINATION",
        ),
    ),
    "pos_cash_balance": CleaningRules(
        keys=("SK_ID_PREV", "SK_ID_CURR"),
        count_columns=("CNT_INSTALMENT", "CNT_INSTALMENT_FUTURE"),
        offset_columns=("MONTHS_BALANCE",),
        required=(
            "SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "CNT_INSTALMENT",
            "CNT_INSTALMENT_FUTURE", "NAME_CONTRACT_STATUS", "SK_DPD", "SK_DPD_DEF",
        ),
    ),
    "credit_card_balance": CleaningRules(
        keys=("SK_ID_PREV", "SK_ID_CURR"),
        count_columns=(
            "CNT_DRAWINGS_ATM_CURRENT",
            "CNT_DRAWINGS_OTHER_CURRENT",
            "CNT_DRAWINGS_POS_CURRENT",
            "CNT_INSTALMENT_MATURE_CUM",
        ),
        offset_columns=("MONTHS_BALANCE",),
        non_negative_amounts=("AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT"),
        required=(
            "SK_ID_PREV", "SK_ID_CURR", "MONTHS_BALANCE", "AMT_BALANCE",
            "AMT_CREDIT_LIMIT_ACTUAL", "AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT",
            "AMT_PAYMENT_TOTAL_CURRENT", "CNT_DRAWINGS_ATM_CURRENT",
            "CNT_DRAWINGS_OTHER_CURRENT", "CNT_DRAWINGS_POS_CURRENT",
            "CNT_INSTALMENT_MATURE_CUM",
        ),
    ),
    "installments_payments": CleaningRules(
        keys=("SK_ID_PREV", "SK_ID_CURR"),
        offset_columns=("DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT"),
        normalize_text=False,
        required=(
            "SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER",
            "DAYS_INSTALMENT", "DAYS_ENTRY_PAYMENT", "AMT_INSTALMENT", "AMT_PAYMENT",
        ),
    ),
}

# Derived row-level feature columns added by cleaning, per silver table.
DERIVED_COLUMNS = {
    "application": ("AGE_YEARS", "EMPLOYMENT_YEARS", "CREDIT_INCOME_RATIO", "ANNUITY_INCOME_RATIO"),
    "bureau": ("DEBT_CREDIT_RATIO", "OVERDUE_CREDIT_RATIO"),
    "credit_card_balance": ("CREDIT_UTILIZATION_RATIO", "PAYMENT_TO_BALANCE_RATIO"),
    "installments_payments": ("PAYMENT_DIFFERENCE", "PAYMENT_RATIO"),
    "pos_cash_balance": ("INSTALLMENT_REMAINING",),
    "previous_application": ("CREDIT_APPLICATION_RATIO", "CREDIT_GOODS_RATIO"),
}

# The customer-dimension attributes, in table order.
CUSTOMER_ATTRIBUTES = (
    "CODE_GENDER",
    "FLAG_OWN_CAR",
    "FLAG_OWN_REALTY",
    "CNT_CHILDREN",
    "CNT_FAM_MEMBERS",
    "NAME_EDUCATION_TYPE",
    "NAME_FAMILY_STATUS",
    "NAME_INCOME_TYPE",
    "OCCUPATION_TYPE",
    "ORGANIZATION_TYPE",
    "NAME_HOUSING_TYPE",
    "REGION_POPULATION_RELATIVE",
    "REGION_RATING_CLIENT",
    "REGION_RATING_CLIENT_W_CITY",
)

# Income, age and exposure segment boundaries (lower bound of the next segment).
INCOME_BOUNDS = (100_000, 300_000)
AGE_BOUNDS = (25, 50)
EXPOSURE_BOUNDS = (2, 5)
# Risk-flag cut-offs.
HIGH_UTILIZATION = 0.80
HIGH_DEBT_RATIO = 0.70

# (segment type, fact column) pairs used by the segment marts.
SEGMENT_COLUMNS = (
    ("INCOME", "INCOME_SEGMENT"),
    ("AGE", "AGE_SEGMENT"),
    ("CREDIT_EXPOSURE", "CREDIT_EXPOSURE_SEGMENT"),
)
