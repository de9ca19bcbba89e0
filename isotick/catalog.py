"""Query registry. Each query takes a session and an archive directory and returns a DataFrame."""

from isotick.jobs import (
    max_temperature,
    price_load,
    price_tables,
    weather_tables,
    weather_upserts,
)
from isotick.plans.identifiers import checks, lineage, mappings, names, unmapped
from isotick.plans.prices import (
    audit,
    corrections,
    coverage,
    duplicates,
    feed,
    history,
    load,
    market,
    profile,
    splits,
)
from isotick.plans.weather import (
    climate,
    clusters,
    forecast,
    geography,
    grid,
    homogenise,
    intake,
    maxima,
    quality,
)
from isotick.streaming import prices, readings, temperatures

QUERIES = {
    query.__name__: query
    for query in (
        # Yearly maxima
        max_temperature.max_temperature_text,
        max_temperature.max_temperature_report,
        max_temperature.max_temperature_sql,
        max_temperature.max_temperature_structured,
        temperatures.max_temperature_stream,
        weather_upserts.max_temperature_incremental,
        maxima.max_temperature_record_holders,
        maxima.max_temperature_year_change,
        maxima.max_temperature_screened,
        # Weather tables
        weather_tables.station_parse,
        weather_tables.observation_convert,
        weather_tables.observation_rejects,
        weather_tables.observation_country_enrich,
        weather_upserts.observation_upsert,
        # Weather quality
        quality.station_coverage,
        quality.observation_feed_compare,
        quality.temperature_spikes,
        quality.temperature_gap_fill,
        intake.station_validate,
        intake.delivery_delays,
        intake.station_key_repairs,
        geography.station_neighbours,
        geography.station_sites,
        homogenise.station_level_shifts,
        homogenise.station_homogenise,
        # Climate
        climate.temperature_rollup,
        climate.temperature_anomalies,
        climate.station_trends,
        grid.temperature_grid,
        climate.heat_waves,
        climate.country_temperature_index,
        climate.temperature_quantiles_approx,
        clusters.station_climate_clusters,
        forecast.temperature_forecast,
        # Weather streams
        readings.observation_ingest_stream,
        readings.station_uptime_stream,
        temperatures.weekly_temperature_stream,
        temperatures.record_alerts_stream,
        # The price load and its steps
        price_load.price_load,
        price_load.price_load_latest_expired,
        feed.price_exchange_enrich,
        load.price_resolve_as_of,
        mappings.superseded_ids,
        load.price_drop_superseded,
        load.mapping_reopen,
        load.price_second_pass,
        feed.price_unpivot,
        # Feed quality
        price_load.price_rejects,
        audit.price_load_audit,
        load.price_restatement,
        unmapped.unmapped_ids,
        unmapped.unmapped_name_matches,
        names.resolved_name_mismatches,
        coverage.feed_completeness,
        price_tables.distinct_ids_approx,
        profile.heavy_ids_approx,
        corrections.price_corrections,
        corrections.price_correction_risk,
        price_load.price_feed_formats,
        # The mapping table
        price_tables.mapping_upsert,
        price_tables.mapping_versions,
        price_tables.mapping_compact,
        checks.mapping_validate,
        checks.mapping_overlaps,
        checks.mapping_gaps,
        checks.id_crosswalk,
        lineage.id_lineage_groups,
        lineage.id_successor_chains,
        # The price table
        price_tables.sec_price_upsert,
        price_tables.consolidated_closes,
        price_tables.price_export_external_ids,
        history.sec_price_wide,
        history.price_conflicts,
        history.stale_prices,
        history.close_forward_fill,
        duplicates.duplicate_series_approx,
        coverage.exchange_closures,
        coverage.security_coverage,
        splits.price_wrong_ticks,
        splits.share_splits,
        splits.split_adjusted_closes,
        # Markets
        market.returns_and_volatility,
        market.monthly_bars,
        market.exchange_index,
        market.quote_spreads,
        # Price streams
        prices.price_load_stream,
        prices.latest_prices_stream,
        prices.late_mapping_stream,
    )
}
