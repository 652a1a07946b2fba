"""Every job that has reference SQL returns the same rows on sf0.01 and on the odd tables."""

import pytest

from fundcast.plans import applications as A
from fundcast.plans import encoding as E
from fundcast.plans import essays as ES
from fundcast.plans import guidance as G
from fundcast.plans import outlook as O
from fundcast.plans import repair as RP
from fundcast.plans import reports as R
from fundcast.plans import splits as S
from fundcast.plans import staging as ST
from fundcast.plans import text as T
from fundcast.sources import ingest as I
from oracle import assert_same, duck

PAIRS = [
    (ST.label_projects, ST.LABEL_PROJECTS_SQL), (ST.teacher_gender, ST.TEACHER_GENDER_SQL),
    (ST.stage_project_table, ST.STAGE_PROJECT_TABLE_SQL),
    (R.rate_by_state_month, R.RATE_BY_STATE_MONTH_SQL), (R.class_balance, R.CLASS_BALANCE_SQL),
    (R.dimension_report, R.DIMENSION_REPORT_SQL), (R.describe_numeric, R.DESCRIBE_NUMERIC_SQL),
    (R.cost_quantiles, R.COST_QUANTILES_SQL), (R.cost_outliers, R.COST_OUTLIERS_SQL),
    (R.cost_box_by_month, R.COST_BOX_BY_MONTH_SQL), (R.rate_by_tag_and_grade, R.RATE_BY_TAG_AND_GRADE_SQL),
    (R.cost_auc_by_state, R.COST_AUC_BY_STATE_SQL), (R.resource_rollup, R.RESOURCE_ROLLUP_SQL),
    (R.application_item_rollup, R.APPLICATION_ITEM_ROLLUP_SQL), (R.null_profile, R.NULL_PROFILE_SQL),
    (R.reconcile_project_costs, R.RECONCILE_PROJECT_COSTS_SQL), (R.reconcile_summary, R.RECONCILE_SUMMARY_SQL),
    (R.dedupe_donations, R.DEDUPE_DONATIONS_SQL), (R.category_value_counts, R.CATEGORY_VALUE_COUNTS_SQL),
    (R.vendor_share, R.VENDOR_SHARE_SQL), (R.donor_profiles, R.DONOR_PROFILES_SQL),
    (R.one_time_donor_share_by_state, R.ONE_TIME_DONOR_SHARE_BY_STATE_SQL),
    (T.clean_essay_text, T.CLEAN_ESSAY_TEXT_SQL), (T.scrub_legacy_text, T.SCRUB_LEGACY_TEXT_SQL),
    (T.split_subject_tags, T.SPLIT_SUBJECT_TAGS_SQL), (T.merge_essay_layouts, T.MERGE_ESSAY_LAYOUTS_SQL),
    (T.category_word_counts, T.CATEGORY_WORD_COUNTS_SQL), (T.align_tags_new_rows, T.ALIGN_TAGS_NEW_ROWS_SQL),
    (T.essay_length_profile, T.ESSAY_LENGTH_PROFILE_SQL),
    (T.top_title_terms_by_outcome, T.TOP_TITLE_TERMS_BY_OUTCOME_SQL),
    (T.ngram_vocabulary, T.NGRAM_VOCABULARY_SQL), (T.tfidf_essays, T.TFIDF_ESSAYS_SQL),
    (T.idf_table, T.IDF_TABLE_SQL),
    (E.label_encode_categories, E.LABEL_ENCODE_CATEGORIES_SQL),
    (E.decode_category_codes, E.DECODE_CATEGORY_CODES_SQL), (E.one_hot_categories, E.ONE_HOT_CATEGORIES_SQL),
    (E.standard_scale_numeric, E.STANDARD_SCALE_NUMERIC_SQL), (E.minmax_scale_numeric, E.MINMAX_SCALE_NUMERIC_SQL),
    (S.head_sample, S.HEAD_SAMPLE_SQL), (S.class_weights, S.CLASS_WEIGHTS_SQL),
    (A.state_month_rate_pivot, A.STATE_MONTH_RATE_PIVOT_SQL),
    (A.state_month_count_pivot, A.STATE_MONTH_COUNT_PIVOT_SQL),
    (A.binned_rate_items_cost, A.BINNED_RATE_ITEMS_COST_SQL), (A.tag_outcome_summary, A.TAG_OUTCOME_SUMMARY_SQL),
    (A.top_states_by_applications, A.TOP_STATES_BY_APPLICATIONS_SQL),
    (A.approval_rate_by_gender_month, A.APPROVAL_RATE_BY_GENDER_MONTH_SQL),
    (A.expand_scenarios, A.EXPAND_SCENARIOS_SQL),
    (R.funding_time_by_category, R.FUNDING_TIME_BY_CATEGORY_SQL),
    (R.expiry_risk_by_cost_band, R.EXPIRY_RISK_BY_COST_BAND_SQL),
    (R.donor_retention_by_year, R.DONOR_RETENTION_BY_YEAR_SQL),
    (R.vendor_price_drift, R.VENDOR_PRICE_DRIFT_SQL),
    (G.similar_funded_projects, G.SIMILAR_FUNDED_PROJECTS_SQL), (G.teacher_track_record, G.TEACHER_TRACK_RECORD_SQL),
    (G.school_repeat_funding, G.SCHOOL_REPEAT_FUNDING_SQL), (I.projects_csv_handover, I.PROJECTS_CSV_HANDOVER_SQL),
    (O.live_drift_report, O.LIVE_DRIFT_REPORT_SQL), (O.requested_item_effect, O.REQUESTED_ITEM_EFFECT_SQL),
    (RP.repair_resource_lines, RP.REPAIR_RESOURCE_LINES_SQL),
    (ES.essay_term_lift, ES.ESSAY_TERM_LIFT_SQL), (ES.essay_sentiment_outcome, ES.ESSAY_SENTIMENT_OUTCOME_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    d = str(data_root / folder)
    assert_same(job(spark, d).collect(), duck(d, sql))
