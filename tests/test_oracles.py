"""Each query against its plain-SQL statement, run by DuckDB on the same tables."""

import os

import pytest
from compare import assert_same, duck

from conftest import data_root
from wardstat.plans import baskets, chats, history, multimodal, notes, portal, replies, risk, segments, stays, survey, triage, vitals
from wardstat.streaming import chat_streams

CASES = {
    "chat_log_repair": (chats.chat_log_repair_query, chats.CHAT_LOG_REPAIR_SQL),
    "feedback_replies": (replies.feedback_replies_query, replies.FEEDBACK_REPLIES_SQL),
    "readmissions": (history.readmissions_query, history.READMISSIONS_SQL),
    "lab_followup": (history.lab_followup_query, history.LAB_FOLLOWUP_SQL),
    "patient_timeline": (history.patient_timeline_query, history.PATIENT_TIMELINE_SQL),
    "patient_holdout_split": (risk.patient_holdout_split_query, risk.PATIENT_HOLDOUT_SPLIT_SQL),
    "note_sample": (notes.note_sample_query, notes.NOTE_SAMPLE_SQL),
    "stratified_holdout": (survey.stratified_holdout_query, survey.STRATIFIED_HOLDOUT_SQL),
    "stream_sentiment_totals": (chat_streams.stream_sentiment_totals_query, chat_streams.STREAM_SENTIMENT_TOTALS_SQL),
    "stream_daily_chat_counts": (chat_streams.stream_daily_chat_counts_query, chat_streams.STREAM_DAILY_CHAT_COUNTS_SQL),
    "stream_message_triage": (chat_streams.stream_message_triage_query, chat_streams.STREAM_MESSAGE_TRIAGE_SQL),
    "message_triage": (triage.message_triage_query, triage.MESSAGE_TRIAGE_SQL),
    "translation_routes": (triage.translation_routes_query, triage.TRANSLATION_ROUTES_SQL),
    "survey_labels": (survey.survey_labels_query, survey.SURVEY_LABELS_SQL),
    "survey_feedback": (survey.survey_feedback_query, survey.SURVEY_FEEDBACK_SQL),
    "facility_median_rating": (survey.facility_median_rating_query, survey.FACILITY_MEDIAN_RATING_SQL),
    "class_weights": (survey.class_weights_query, survey.CLASS_WEIGHTS_SQL),
    "survey_label_agreement": (survey.survey_label_agreement_query, survey.SURVEY_LABEL_AGREEMENT_SQL),
    "survey_label_report": (survey.survey_label_report_query, survey.SURVEY_LABEL_REPORT_SQL),
    "feedback_tfidf": (survey.feedback_tfidf_query, survey.FEEDBACK_TFIDF_SQL),
    "admission_baskets": (baskets.admission_baskets_query, baskets.ADMISSION_BASKETS_SQL),
    "frequent_itemsets": (baskets.frequent_itemsets_query, baskets.FREQUENT_ITEMSETS_SQL),
    "association_rules": (baskets.association_rules_query, baskets.ASSOCIATION_RULES_SQL),
    "top_rules": (baskets.top_rules_query, baskets.TOP_RULES_SQL),
    "multimodal_dataset": (multimodal.multimodal_dataset_query, multimodal.MULTIMODAL_DATASET_SQL),
    "segment_features": (segments.segment_features_query, segments.SEGMENT_FEATURES_SQL),
    "mean_note_embedding": (notes.mean_note_embedding_query, notes.MEAN_NOTE_EMBEDDING_SQL),
    "note_neighbours": (notes.note_neighbours_query, notes.NOTE_NEIGHBOURS_SQL),
    "note_text_clean": (notes.note_text_clean_query, notes.NOTE_TEXT_CLEAN_SQL),
    "vitals_conform": (vitals.vitals_conform_query, vitals.VITALS_CONFORM_SQL),
    "vitals_series_check": (vitals.vitals_series_check_query, vitals.VITALS_SERIES_CHECK_SQL),
    "vitals_snapshot_expansion": (vitals.vitals_snapshot_expansion_query, vitals.VITALS_SNAPSHOT_EXPANSION_SQL),
    "vitals_windows": (vitals.vitals_windows_query, vitals.VITALS_WINDOWS_SQL),
    "latest_vitals_window": (vitals.latest_vitals_window_query, vitals.LATEST_VITALS_WINDOW_SQL),
    "vitals_minmax_scaling": (vitals.vitals_minmax_scaling_query, vitals.VITALS_MINMAX_SCALING_SQL),
    "vitals_summary": (vitals.vitals_summary_query, vitals.VITALS_SUMMARY_SQL),
    "modal_risk": (vitals.modal_risk_query, vitals.MODAL_RISK_SQL),
    "naive_forecast_metrics": (vitals.naive_forecast_metrics_query, vitals.NAIVE_FORECAST_METRICS_SQL),
    "risk_rule_auc": (vitals.risk_rule_auc_query, vitals.RISK_RULE_AUC_SQL),
    "condition_flags": (risk.condition_flags_query, risk.CONDITION_FLAGS_SQL),
    "lab_stats": (risk.lab_stats_query, risk.LAB_STATS_SQL),
    "diabetes_risk_dataset": (risk.diabetes_risk_dataset_query, risk.DIABETES_RISK_DATASET_SQL),
    "risk_feature_scaling": (risk.risk_feature_scaling_query, risk.RISK_FEATURE_SCALING_SQL),
    "admission_one_hot": (risk.admission_one_hot_query, risk.ADMISSION_ONE_HOT_SQL),
    "clinical_table_profile": (risk.clinical_table_profile_query, risk.CLINICAL_TABLE_PROFILE_SQL),
    "chat_log_ingest": (chats.chat_log_ingest_query, chats.CHAT_LOG_INGEST_SQL),
    "chat_daily_activity": (chats.chat_daily_activity_query, chats.CHAT_DAILY_ACTIVITY_SQL),
    "recent_chats": (chats.recent_chats_query, chats.RECENT_CHATS_SQL),
    "recent_sentiment_mix": (chats.recent_sentiment_mix_query, chats.RECENT_SENTIMENT_MIX_SQL),
    "chat_language_counts": (chats.chat_language_counts_query, chats.CHAT_LANGUAGE_COUNTS_SQL),
    "chat_sentiment_counts": (chats.chat_sentiment_counts_query, chats.CHAT_SENTIMENT_COUNTS_SQL),
    "feedback_explorer": (chats.feedback_explorer_query, chats.FEEDBACK_EXPLORER_SQL),
    "feedback_top_words": (chats.feedback_top_words_query, chats.FEEDBACK_TOP_WORDS_SQL),
    "emotion_scores": (chats.emotion_scores_query, chats.EMOTION_SCORES_SQL),
    "keyword_sentiment": (chats.keyword_sentiment_query, chats.KEYWORD_SENTIMENT_SQL),
    "merge_new_users": (portal.merge_new_users_query, portal.MERGE_NEW_USERS_SQL),
    "user_directory": (portal.user_directory_query, portal.USER_DIRECTORY_SQL),
    "build_sessions": (portal.build_sessions_query, portal.BUILD_SESSIONS_SQL),
    "los_dataset": (stays.los_dataset_query, stays.LOS_DATASET_SQL),
    "los_by_admission_type": (stays.los_by_admission_type_query, stays.LOS_BY_ADMISSION_TYPE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, scale):
    root = os.path.join(data_root(), scale)
    query, sql = CASES[name]
    assert_same(query(spark, root), duck(root), sql)
