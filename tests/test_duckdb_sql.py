"""Each job against its DuckDB SQL, run by DuckDB over the same tables.

Runs on the mid-size tables and on the small table copy that carries NULLs,
repeated rows and repeated keys.  Jobs whose SQL orders its rows
are also compared in order.
"""

from __future__ import annotations

import os

import pytest

from civitas.plans import census_checks as CC
from civitas.plans import census_load as CL
from civitas.plans import census_reports as CR
from civitas.plans import weblog_activity as WA
from civitas.plans import weblog_ingest as WI
from civitas.plans import weblog_links as WK
from civitas.plans import weblog_referrers as WF
from civitas.plans import weblog_reports as WR
from civitas.plans import weblog_visitors as WV
from civitas.streaming import weblog as WS
from tests.compare import assert_same_rows
from tests.conftest import data_root, duck_for

# (job, DuckDB SQL, compare in order)
CASES = {
    "weblog_strict_ingest": (WI.weblog_strict_ingest, WI.STRICT_REQUESTS_SQL, False),
    "weblog_lenient_csv_export": (WI.weblog_lenient_csv_export, WI.LENIENT_REQUESTS_SQL, False),
    "weblog_parsed_by_day_export": (WI.weblog_parsed_by_day_export, WI.STRICT_REQUESTS_BY_DAY_SQL, False),
    "weblog_stream_ingest": (WS.weblog_stream_ingest, WI.STRICT_REQUESTS_SQL, False),
    "log_protocol_counts": (WR.log_protocol_counts, WR.PROTOCOL_COUNTS_SQL, False),
    "log_protocol_counts_lenient": (WI.log_protocol_counts_lenient, WI.LENIENT_PROTOCOL_COUNTS_SQL, False),
    "log_status_counts": (WR.log_status_counts, WR.STATUS_COUNTS_SQL, True),
    "log_method_counts": (WR.log_method_counts, WR.METHOD_COUNTS_SQL, True),
    "log_top_resource_bytes": (WR.log_top_resource_bytes, WR.TOP_RESOURCE_BYTES_SQL, True),
    "log_top_resource_hits": (WR.log_top_resource_hits, WR.TOP_RESOURCE_HITS_SQL, True),
    "log_busiest_days": (WR.log_busiest_days, WR.BUSIEST_DAYS_SQL, True),
    "log_top_hosts": (WR.log_top_hosts, WR.TOP_HOSTS_SQL, True),
    "log_busiest_hours": (WR.log_busiest_hours, WR.BUSIEST_HOURS_SQL, True),
    "log_404_per_day": (WR.log_404_per_day, WR.NOT_FOUND_PER_DAY_SQL, True),
    "log_404_top_resources": (WR.log_404_top_resources, WR.NOT_FOUND_TOP_RESOURCES_SQL, True),
    "log_404_top_hosts": (WR.log_404_top_hosts, WR.NOT_FOUND_TOP_HOSTS_SQL, True),
    "log_bytes_per_day": (WR.log_bytes_per_day, WR.BYTES_PER_DAY_SQL, False),
    "log_requests_by_day_hour": (WR.log_requests_by_day_hour, WR.REQUESTS_BY_DAY_HOUR_SQL, False),
    "log_status_by_day": (WR.log_status_by_day, WR.STATUS_BY_DAY_SQL, False),
    "log_distinct_hosts_per_day": (WR.log_distinct_hosts_per_day, WR.DISTINCT_HOSTS_PER_DAY_SQL, False),
    "log_status_class_shares_per_day": (WR.log_status_class_shares_per_day,
                                        WR.STATUS_CLASS_SHARES_PER_DAY_SQL, False),
    "log_top_resources_per_day": (WR.log_top_resources_per_day, WR.TOP_RESOURCES_PER_DAY_SQL, False),
    "log_parse_failures": (WI.log_parse_failures, WI.PARSE_FAILURES_SQL, False),
    "log_lines_dedup": (WA.log_lines_dedup, WA.LINES_DEDUP_SQL, False),
    "log_file_summary": (WA.log_file_summary, WA.FILE_SUMMARY_SQL, False),
    "log_late_lines": (WA.log_late_lines, WA.LATE_LINES_SQL, False),
    "log_host_sessions": (WA.log_host_sessions, WA.HOST_SESSIONS_SQL, False),
    "log_404_per_day_stream": (WS.log_404_per_day_stream, WR.NOT_FOUND_PER_DAY_SQL, False),
    "log_hourly_counts_stream": (WS.log_hourly_counts_stream, WS.HOURLY_COUNTS_SQL, False),
    "log_dedup_stream": (WS.log_dedup_stream, WS.DEDUP_SQL, False),
    "log_failure_templates": (WI.log_failure_templates, WI.FAILURE_TEMPLATES_SQL, False),
    "log_link_breaks": (WK.log_link_breaks, WK.LINK_BREAKS_SQL, False),
    "log_page_rank": (WK.log_page_rank, WK.PAGE_RANK_SQL, False),
    "log_pages_visited_together": (WK.log_pages_visited_together, WK.PAGES_VISITED_TOGETHER_SQL, False),
    "log_open_visits_per_minute": (WV.log_open_visits_per_minute, WV.OPEN_VISITS_PER_MINUTE_SQL, False),
    "census_csv_load": (CL.census_csv_load, CL.CSV_LOAD_SQL, False),
    "census_load_rejects": (CL.census_load_rejects, CL.LOAD_REJECTS_SQL, False),
    "census_month_change": (CL.census_month_change, CL.MONTH_CHANGE_SQL, False),
    "census_partitioned_parquet_export": (CL.census_partitioned_parquet_export, CL.PARTITIONED_EXPORT_SQL, False),
    "census_partitioned_csv_export": (CL.census_partitioned_csv_export, CL.PARTITIONED_EXPORT_SQL, False),
    "census_trim_strings": (CR.census_trim_strings, CR.TRIM_STRINGS_SQL, False),
    "census_neighbourhoods": (CR.census_neighbourhoods, CR.NEIGHBOURHOODS_SQL, True),
    "census_count_distinct_barrios": (CR.census_count_distinct_barrios, CR.COUNT_DISTINCT_BARRIOS_SQL, False),
    "census_district_name_length": (CR.census_district_name_length, CR.DISTRICT_NAME_LENGTH_SQL, False),
    "census_constant_column": (CR.census_constant_column, CR.CONSTANT_COLUMN_SQL, False),
    "census_drop_column": (CR.census_drop_column, CR.DROP_COLUMN_SQL, False),
    "census_population_totals": (CR.census_population_totals, CR.POPULATION_TOTALS_SQL, True),
    "census_group_subtotal": (CR.census_group_subtotal, CR.GROUP_SUBTOTAL_SQL, False),
    "census_join_by_name": (CR.census_join_by_name, CR.JOIN_BY_NAME_SQL, False),
    "census_join_full_key": (CR.census_join_full_key, CR.JOIN_FULL_KEY_SQL, False),
    "census_window_total": (CR.census_window_total, CR.WINDOW_TOTAL_SQL, False),
    "census_pivot_women_by_age": (CR.census_pivot_women_by_age, CR.PIVOT_WOMEN_BY_AGE_SQL, True),
    "census_women_shares_by_age": (CR.census_women_shares_by_age, CR.WOMEN_SHARES_BY_AGE_SQL, True),
    "census_dedup_rows": (CR.census_dedup_rows, CR.DEDUP_ROWS_SQL, False),
    "census_district_totals": (CR.census_district_totals, CR.DISTRICT_TOTALS_SQL, False),
    "census_age_pyramid": (CR.census_age_pyramid, CR.AGE_PYRAMID_SQL, True),
    "census_foreign_share_by_barrio": (CR.census_foreign_share_by_barrio, CR.FOREIGN_SHARE_BY_BARRIO_SQL, True),
    "census_barrio_rank_in_district": (CR.census_barrio_rank_in_district, CR.BARRIO_RANK_IN_DISTRICT_SQL, False),
    "census_rollup_totals": (CR.census_rollup_totals, CR.ROLLUP_TOTALS_SQL, False),
    "census_sections_per_barrio": (CR.census_sections_per_barrio, CR.SECTIONS_PER_BARRIO_SQL, False),
    "census_median_age_by_district": (CR.census_median_age_by_district, CR.MEDIAN_AGE_BY_DISTRICT_SQL, False),
    "census_name_variants": (CR.census_name_variants, CR.NAME_VARIANTS_SQL, False),
    "census_shared_barrio_names": (CR.census_shared_barrio_names, CR.SHARED_BARRIO_NAMES_SQL, False),
    "census_sex_ratio_by_district": (CR.census_sex_ratio_by_district, CR.SEX_RATIO_BY_DISTRICT_SQL, False),
    "log_resource_spellings": (WR.log_resource_spellings, WR.RESOURCE_SPELLINGS_SQL, False),
    "log_error_rates_by_hour": (WR.log_error_rates_by_hour, WR.ERROR_RATES_BY_HOUR_SQL, False),
    "weblog_combined_ingest": (WF.weblog_combined_ingest, WF.COMBINED_REQUESTS_SQL, False),
    "log_bot_traffic_share": (WF.log_bot_traffic_share, WF.BOT_TRAFFIC_SHARE_SQL, False),
    "log_broken_links": (WF.log_broken_links, WF.BROKEN_LINKS_SQL, False),
    "log_referring_sites": (WF.log_referring_sites, WF.REFERRING_SITES_SQL, False),
    "log_session_length_quantiles": (WV.log_session_length_quantiles, WV.SESSION_LENGTH_QUANTILES_SQL, False),
    "log_host_retention": (WV.log_host_retention, WV.HOST_RETENTION_SQL, False),
    "log_traffic_vs_usual": (WV.log_traffic_vs_usual, WV.TRAFFIC_VS_USUAL_SQL, False),
    "census_register_update": (CL.census_register_update, CL.REGISTER_UPDATE_SQL, False),
    "census_register_history": (CL.census_register_history, CL.REGISTER_HISTORY_SQL, False),
    "census_quality_report": (CC.census_quality_report, CC.QUALITY_REPORT_SQL, False),
    "census_age_bands_by_district": (CR.census_age_bands_by_district, CR.AGE_BANDS_BY_DISTRICT_SQL, False),
    "census_foreign_segregation": (CR.census_foreign_segregation, CR.FOREIGN_SEGREGATION_SQL, False),
}

DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, name, dataset):
    job, sql, ordered = CASES[name]
    tables_dir = os.path.join(data_root(), dataset)
    con = duck_for(tables_dir)
    want = con.execute(sql).fetchall()
    got = job(spark, tables_dir)
    assert_same_rows(got, want, ordered=ordered)
