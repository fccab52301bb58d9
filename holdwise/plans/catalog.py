"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from holdwise.plans import articles, news, ownership, store
from holdwise.streaming import company_news_stream, feed_store_stream, holding_files_stream, monthly_summary_stream, store_upsert_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # ownership
    "ingest_holdings_files": ownership.ingest_holdings_files,
    "ownership_change_report": ownership.ownership_change_report,
    "legacy_pivot_report": ownership.legacy_pivot_report,
    "filter_code": ownership.filter_code,
    "side_totals": ownership.side_totals,
    "monthly_category_sums": ownership.monthly_category_sums,
    "unpivot_holdings": ownership.unpivot_holdings,
    "category_series": ownership.category_series,
    "flat_report": ownership.flat_report,
    "label_categories_positional": ownership.label_categories_positional,
    "distinct_codes": ownership.distinct_codes,
    "monthly_summary": ownership.monthly_summary,
    "summary_rollup": ownership.summary_rollup,
    "label_series": ownership.label_series,
    "combined_category_sums": ownership.combined_category_sums,
    "pivot_report": ownership.pivot_report,
    "latest_month": ownership.latest_month,
    "latest_category_mix": ownership.latest_category_mix,
    "latest_side_mix": ownership.latest_side_mix,
    "combined_change_table": ownership.combined_change_table,
    "order_months": ownership.order_months,
    "share_of_reported_total": ownership.share_of_reported_total,
    "format_report": ownership.format_report,
    "sink_reports": ownership.sink_reports,
    "holdings_quality_check": ownership.holdings_quality_check,
    "foreign_flow_leaders": ownership.foreign_flow_leaders,
    "parse_month": ownership.parse_month_rows,
    "approx_foreign_share_quantiles": ownership.approx_foreign_share_quantiles,
    "month_end_balances": ownership.month_end_balances,
    "accumulation_streaks": ownership.accumulation_streaks,
    "ingest_holdings_folder": ownership.ingest_holdings_folder,
    "market_value_by_investor": ownership.market_value_by_investor,
    # news
    "company_news_digest": news.company_news_digest,
    "ingest_feed_payloads": news.ingest_feed_payloads,
    "feed_payload_rejects": news.feed_payload_rejects,
    "scan_companies": news.scan_companies,
    "expand_aliases": news.expand_aliases,
    "lookup_company": news.lookup_company,
    "select_sources": news.select_sources,
    "match_news": news.match_news,
    "company_news": news.company_news,
    "dedupe_news": news.dedupe_news,
    "order_news": news.order_news,
    "top_news": news.top_news,
    "news_fallback": news.news_fallback,
    "parse_search_items": news.parse_search_items,
    "search_queries": news.search_queries,
    "parse_published": news.parse_published_items,
    "news_digest": news.news_digest,
    "clean_company_name": news.clean_company_names,
    "split_extra_keywords": news.split_extra_keywords,
    "feed_health": news.feed_health,
    "news_mentions_monthly": news.news_mentions_monthly,
    "approx_news_reach": news.approx_news_reach,
    "attach_content": news.attach_content,
    "news_stories": news.news_stories,
    "keyword_audit": news.keyword_audit,
    "news_subjects": news.news_subjects,
    "ownership_alerts": news.ownership_alerts,
    "feed_contribution": news.feed_contribution,
    "company_news_page": news.company_news_page,
    "article_fetch_plan": news.article_fetch_plan,
    # articles
    "extract_articles": articles.extract_articles,
    "filter_html_responses": articles.filter_html_responses,
    "strip_html": articles.strip_html,
    "extract_by_selector": articles.extract_by_selector,
    "extract_paragraphs": articles.extract_paragraphs,
    "extract_main_content": articles.extract_main_content,
    # store
    "news_store_refresh": store.news_store_refresh,
    "store_rows": store.store_rows,
    "link_hash": store.link_hash,
    "upsert_refresh": store.upsert_refresh,
    "upsert_keep_headline": store.upsert_keep_headline,
    "store_ttl_filter": store.store_ttl_filter,
    "store_freshness": store.store_freshness,
    "store_top_k": store.store_top_k,
    "scan_store": store.scan_store,
    "sink_store": store.sink_store,
    "refresh_stale": store.refresh_stale,
    "news_store_history": store.news_store_history,
    # streaming
    "stream_monthly_summary": monthly_summary_stream.stream_monthly_summary,
    "stream_company_news": company_news_stream.stream_company_news,
    "stream_store_upsert": store_upsert_stream.stream_store_upsert,
    "stream_feeds_to_store": feed_store_stream.stream_feeds_to_store,
    "stream_files_to_report": holding_files_stream.stream_files_to_report,
}
