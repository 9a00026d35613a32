import os

import pytest

from testtrail.plans import exploration as X
from testtrail.plans import matching as M
from testtrail.plans import outcomes as O
from testtrail.plans import report as P
from testtrail.plans import repositivity as R
from testtrail.plans import surveillance as W
from testtrail.plans import taxonomy as T
from tests.reference import compare

CASES = [
    ("typed_lab_tests", R.typed_lab_tests, R.TYPED_LAB_TESTS_SQL),
    ("part_file_tests", R.part_file_tests, R.PART_FILE_TESTS_SQL),
    ("result_recode_inclusive", R.result_recode_inclusive, R.RESULT_RECODE_INCLUSIVE_SQL),
    ("valid_tests", R.valid_tests, R.VALID_TESTS_SQL),
    ("rejected_tests", R.rejected_tests, R.REJECTED_TESTS_SQL),
    ("dedup_by_timestamp", R.dedup_by_timestamp, R.DEDUP_BY_TIMESTAMP_SQL),
    ("running_positive_count", R.running_positive_count, R.RUNNING_POSITIVE_COUNT_SQL),
    ("anchored_histories", R.anchored_histories, R.ANCHORED_HISTORIES_SQL),
    ("person_result_signature", R.person_result_signature, R.PERSON_RESULT_SIGNATURE_SQL),
    ("classify_liberal", R.classify_liberal, R.CLASSIFY_LIBERAL_SQL),
    ("classify_conservative", R.classify_conservative, R.CLASSIFY_CONSERVATIVE_SQL),
    ("state_transitions", R.state_transitions, R.STATE_TRANSITIONS_SQL),
    ("run_length_encoding", R.run_length_encoding, R.RUN_LENGTH_ENCODING_SQL),
    ("negative_spell_gaps", R.negative_spell_gaps, R.NEGATIVE_SPELL_GAPS_SQL),
    ("gap_extremes", R.gap_extremes, R.GAP_EXTREMES_SQL),
    ("repositive_gaps_encounter", R.repositive_gaps_encounter, R.REPOSITIVE_GAPS_ENCOUNTER_SQL),
    ("repositive_gaps_person", R.repositive_gaps_person, R.REPOSITIVE_GAPS_PERSON_SQL),
    ("repositive_gaps_long_encounter", R.repositive_gaps_long_encounter, R.REPOSITIVE_GAPS_LONG_ENCOUNTER_SQL),
    ("repositive_gaps_long_person", R.repositive_gaps_long_person, R.REPOSITIVE_GAPS_LONG_PERSON_SQL),
    ("repositive_long_table", R.repositive_long_table, R.REPOSITIVE_LONG_TABLE_SQL),
    ("repositive_index_table", R.repositive_index_table, R.REPOSITIVE_INDEX_TABLE_SQL),
    ("repositive_cohort", R.repositive_cohort, R.REPOSITIVE_COHORT_SQL),
    ("cohort_tests", R.cohort_tests, R.COHORT_TESTS_SQL),
    ("risk_factors_first_row", R.risk_factors_first_row, R.RISK_FACTORS_FIRST_ROW_SQL),
    ("adult_risk_factors", R.adult_risk_factors, R.ADULT_RISK_FACTORS_SQL),
    ("adults_without_tests", R.adults_without_tests, R.ADULTS_WITHOUT_TESTS_SQL),
    ("encounter_result_signature", X.encounter_result_signature, X.ENCOUNTER_RESULT_SIGNATURE_SQL),
    ("sequence_frequency_strict", X.sequence_frequency_strict, X.SEQUENCE_FREQUENCY_STRICT_SQL),
    ("sequence_frequency_inclusive", X.sequence_frequency_inclusive, X.SEQUENCE_FREQUENCY_INCLUSIVE_SQL),
    ("sequence_frequency_by_assay_strict", X.sequence_frequency_by_assay_strict, X.SEQUENCE_FREQUENCY_BY_ASSAY_STRICT_SQL),
    ("sequence_frequency_by_assay_inclusive", X.sequence_frequency_by_assay_inclusive,
     X.SEQUENCE_FREQUENCY_BY_ASSAY_INCLUSIVE_SQL),
    ("vaccination_entry_dates", M.vaccination_entry_dates, M.VACCINATION_ENTRY_DATES_SQL),
    ("treatment_arms", M.treatment_arms, M.TREATMENT_ARMS_SQL),
    ("median_collection_date", M.median_collection_date, M.MEDIAN_COLLECTION_DATE_SQL),
    ("dedup_by_day", M.dedup_by_day, M.DEDUP_BY_DAY_SQL),
    ("study_origin", M.study_origin, M.STUDY_ORIGIN_SQL),
    ("person_day_panel", M.person_day_panel, M.PERSON_DAY_PANEL_SQL),
    ("rolling_risk_set", M.rolling_risk_set, M.ROLLING_RISK_SET_SQL),
    ("propensity_scores", M.propensity_scores, M.PROPENSITY_SCORES_SQL),
    ("person_patterns", T.person_patterns, T.PERSON_PATTERNS_SQL),
    ("pattern_detail_counts", T.pattern_detail_counts, T.PATTERN_DETAIL_COUNTS_SQL),
    ("pattern_hierarchy_counts", T.pattern_hierarchy_counts, T.PATTERN_HIERARCHY_COUNTS_SQL),
    ("pattern_taxonomy", T.pattern_taxonomy, T.PATTERN_TAXONOMY_SQL),
    ("concordant_cohort", P.concordant_cohort, P.CONCORDANT_COHORT_SQL),
    ("bmi_clean", P.bmi_clean, P.BMI_CLEAN_SQL),
    ("comorbidity_flags", P.comorbidity_flags, P.COMORBIDITY_FLAGS_SQL),
    ("cohort_covariates", P.cohort_covariates, P.COHORT_COVARIATES_SQL),
    ("continuous_summary", P.continuous_summary, P.CONTINUOUS_SUMMARY_SQL),
    ("categorical_summary", P.categorical_summary, P.CATEGORICAL_SUMMARY_SQL),
    ("cohort_prevalence", P.cohort_prevalence, P.COHORT_PREVALENCE_SQL),
    ("repositivity_curves", O.repositivity_curves, O.REPOSITIVITY_CURVES_SQL),
    ("vaccination_outcome_curves", O.vaccination_outcome_curves, O.VACCINATION_OUTCOME_CURVES_SQL),
    ("weekly_surveillance", W.weekly_surveillance, W.WEEKLY_SURVEILLANCE_SQL),
    ("coding_sensitivity", W.coding_sensitivity, W.CODING_SENSITIVITY_SQL),
    ("reinfection_episodes", W.reinfection_episodes, W.REINFECTION_EPISODES_SQL),
    ("lab_turnaround", W.lab_turnaround, W.LAB_TURNAROUND_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, fn, sql):
    d = os.path.join(data_root, folder)
    compare(fn(spark, d), sql, d)
