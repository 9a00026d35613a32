"""Study values kept in one place.

Operators take these as defaults; callers may pass their own.
"""

# Result texts coded 0 (negative) under every coding.
NEGATIVE_RESULTS = ("2019-nCoV NOT DETECTED", "NEG", "Not Detected")
# Result texts coded 1 (positive) under the strict coding.
POSITIVE_RESULTS_STRICT = ("2019-nCoV DETECTED",)
# Result texts coded 1 under the inclusive coding: strict positives plus presumptive ones.
POSITIVE_RESULTS_INCLUSIVE = ("2019-nCoV DETECTED", "Presumptive Positive", "Presumptive POSITIVE")
# Assay names and their codes; 1 is the main PCR assay of the study.
ASSAY_CODES = (
    ("CoViD19 RT-PCR", 1),
    ("CoVID-19 Rapid PCR", 2),
    ("MDx MERS Coronavirus RT-PCR", 3),
)
MAIN_ASSAY = 1

# Text tokens read as missing when the cohort table is read back by the report.
MISSING_TOKENS = ("N/A", "", "NA")

# Comorbidity columns coded Yes/No, with the names of their 0/1 indicators.
COMORBIDITIES = (
    ("DM", "diabetes_num"),
    ("CAD", "cad_num"),
    ("HTN", "htn_num"),
    ("CKD", "ckd_num"),
    ("ISCHEMIC", "ischemic_num"),
    ("ESRD", "esrd_num"),
)

# BMI values that are recording sentinels, and the upper limit of a plausible BMI.
BMI_SENTINELS = (-10000.0, 0.0)
BMI_MAX = 1000.0

# Categorical covariates of the comparison tables, in display order.
CATEGORICAL_VARIABLES = (
    "gender", "DM", "HTN", "CAD", "CKD", "ESRD", "Ischemic",
    "number_comorbid_num", "number_comorbid_cat3",
)
CONTINUOUS_VARIABLES = ("age",)
# Names of the covariates in the comparison tables.
VARIABLE_LABELS = {
    "age": "Age", "gender": "Gender", "DM": "Diabetes", "HTN": "Hypertention", "CAD": "CAD", "CKD": "CKD", "ESRD": "ESRD",
    "Ischemic": "Ischemic", "number_comorbid_num": "Number of commorbidities", "number_comorbid_cat3": "Commorbidity categories",
}
# Groups for which the share of abnormal histories is reported, with their names.
SUBGROUP_LABELS = {
    "age_cat": "Age", "gender": "Gender", "bmi_cat3": "BMI", "DM": "Diabetes", "HTN": "Hypertention", "number_comorbid_cat3": "Commorbidity categories",
    "CAD": "CAD", "CKD": "CKD", "ESRD": "ESRD", "Ischemic": "Ischemic",
}
# Level order of the comorbidity-count band.
COMORBID_BAND_LEVELS = ("0", "1", ">= 2")

# Part files of the cohort jobs: an underscore, one digit and ".csv" at the end.
PART_FILE_PATTERN = r"_[0-9]\.csv$"

# Minimum number of anchored tests for the main cohort.
MIN_ANCHORED_TESTS = 3
# Consecutive negatives needed before a positive under the conservative label.
CONSERVATIVE_RUN = 2
# Days without a positive after which the next one counts as a new infection.
EPISODE_DAYS = 90
# First study year for the matching panel and the earliest accepted entry date.
PANEL_FIRST_YEAR = 2020
ENTRY_AFTER = "2020-01-01"

# Ordered work on one entity's tests is done in spans of this many seconds.
SLICE_SECONDS = 3_600

# Terms of the model of turning positive again, with their names in its table.
RISK_TERMS = (
    ("age", "Age"), ("gender_num", "Gender"), ("diabetes_num", "Diabetes"), ("htn_num", "Hypertention"),
    ("cad_num", "CAD"), ("ckd_num", "CKD"), ("esrd_num", "ESRD"), ("ischemic_num", "Ischemic"),
)
