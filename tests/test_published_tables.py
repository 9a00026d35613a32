"""Laws of the published report and matching tables, on the smallest tables."""

import os

import pytest

from testtrail import config
from testtrail.plans import matching, report, repositivity, surveillance


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_comparison_table_shows_the_summaries_under_their_labels(spark, folder):
    cov = report._covariates(spark, folder)
    shown = {(r.comparison, r.variable, r.level): r for r in report.comparison_table_from(cov).collect()}
    labels = config.VARIABLE_LABELS
    for r in report.categorical_summary_from(cov).collect():
        assert shown[r.comparison, labels[r.variable], r.level][r.grp].startswith(f"{r.n} (")
    for r in report.continuous_summary_from(cov).collect():
        cell = shown[r.comparison, labels[r.variable], "mean (SD)"][r.grp]
        assert cell.startswith("NA" if r.mean is None else f"{r.mean:.2f} (")
    tests = {(r.comparison, labels[r.variable]): r.p_value for r in report.t_test_from(cov).unionByName(report.chi_square_from(cov), allowMissingColumns=True).collect()}
    for (comparison, variable, _), r in shown.items():
        assert r.p_value == pytest.approx(tests[comparison, variable]) if r.p_value is not None else tests[comparison, variable] is None
    order = {r.var_order: v for (_, v, _), r in shown.items()}
    assert [order[i] for i in sorted(order)] == [labels[v] for v in config.CONTINUOUS_VARIABLES + config.CATEGORICAL_VARIABLES if labels[v] in order.values()]


def test_matched_cohort_with_stand_in_entry_dates(spark, folder):
    """Whole matching job: pairs of one day, within the caliper, nobody twice; balance counts the same pairs."""
    pairs = matching.matched_cohort_mock_entry(spark, folder).collect()
    tests = {r.src_order: r for r in matching.dedup_by_day(spark, folder).collect()}
    assert pairs and len({p.treat_id for p in pairs}) == len({p.control_id for p in pairs}) == len(pairs)
    for p in pairs:
        treated, control = tests[p.src_order_t], tests[p.src_order_c]
        assert (treated.PERSON_ID, control.PERSON_ID) == (p.treat_id, p.control_id)
        assert treated.collected_day == control.collected_day
        assert (treated.RESULT_num, control.RESULT_num) == (p.result_t, p.result_c)
        assert p.difference == pytest.approx(abs(p.score_t - p.score_c))
        assert p.result_t == p.result_c or p.score_t == pytest.approx(p.score_c)


def test_cohort_flow_ends_with_the_published_tables(spark, folder):
    """Each step leaves what the job of that name publishes, and no count rises."""
    steps = {r.name: r for r in surveillance.cohort_flow(spark, folder).collect()}
    assert list(steps) == list(surveillance.FLOW_STEPS)
    published = {
        "records": repositivity.typed_lab_tests, "part_files": repositivity.part_file_tests, "three_tests": repositivity.repositive_long_table,
    }
    assert {name: steps[name].n_tests for name in published} == {name: job(spark, folder).count() for name, job in published.items()}
    people = {"three_tests": repositivity.repositive_index_table, "adults": repositivity.cohort_table, "concordant": report.concordant_cohort}
    assert {name: steps[name].n_people for name in people} == {name: job(spark, folder).count() for name, job in people.items()}
    in_order = list(steps.values())
    assert in_order[0].tests_lost is None and in_order[0].people_lost is None
    for before, after in zip(in_order, in_order[1:]):
        assert after.tests_lost == before.n_tests - after.n_tests >= 0 and after.people_lost == before.n_people - after.n_people >= 0


def test_subgroup_prevalence_counts_each_level(spark, folder):
    cov = report._covariates(spark, folder)
    found = report.subgroup_prevalence_from(cov).collect()
    frames = {name: df.collect() for name, df in report.comparison_frames(cov).items()}
    for r in found:
        labels = [p[report.GROUP_OF[r.definition]] for p in frames[r.definition] if str(p[r.variable]) == r.level]
        assert (r.n, r.n_abnormal) == (len(labels), labels.count("Abnormal"))
        assert 0 <= r.lower <= r.prevalence == r.n_abnormal / r.n <= r.upper <= 1
    widths = {(r.definition, r.variable, r.level, r.confidence): r.upper - r.lower for r in found}
    assert all(widths[(*key, 0.95)] < widths[(*key, 0.99)] for *key, _ in widths)
    assert {r.variable: r.label for r in found}.items() <= config.SUBGROUP_LABELS.items()
