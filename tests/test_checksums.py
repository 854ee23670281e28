"""End-to-end test of the analysis on 60,000 readings, against checksums computed independently of this package.

The readings are synthetic, derived deterministically from the `lineitem` table in the data directory.
"""

from diurnal.operators.climate import compute_monthly_climate
from diurnal.operators.kmeans import fit_grouped_kmeans
from diurnal.operators.observations import mask_missing, select_period, with_day_section
from diurnal.operators.pleasant import filter_pleasant_stations
from diurnal.operators.profiles import (
    build_monthly_profiles,
    resolve_incomplete,
    compute_section_means,
)
from diurnal.queries.tables import MILD_CRITERIA
from diurnal.weather import MEAN_NAMES
from tests import rows

READINGS_SQL = """
WITH numbers AS (
    SELECT l_suppkey AS s, l_partkey AS p, l_orderkey AS o, date(l_shipdate) AS d, month(l_shipdate) AS m,
           int((l_orderkey + 5 * l_linenumber) % 24) AS h,
           350 + 40 * (s % 11) - 80 * abs(m - 7) - 10 * abs(h - 14) + 4 * int(l_quantity) AS t
    FROM {order_lines})
SELECT string(100000 + s) AS station_id, d AS obs_date, m AS month, h AS hour,
       0.1 * if(p % 29 = 0, 99999, t) AS temperature,
       0.1 * if(p % 31 = 0, 99999, t - 20 - p % 150) AS dew_point,
       0.1 * if(p % 37 = 0 OR (s % 10 = 3 AND m = 2), 9999, 15 * (s % 7) + o % 113) AS wind_speed
FROM numbers WHERE NOT (s % 10 = 7 AND m = 6 AND h BETWEEN 10 AND 15)
"""


def test_means_clusters_and_pleasant_stations_match_reference_checksums(
    spark, data_root
):
    order_lines = spark.read.parquet(str(data_root / "sf0.01" / "lineitem.parquet"))
    observations = with_day_section(
        mask_missing(spark.sql(READINGS_SQL, order_lines=order_lines))
    )

    means = compute_section_means(observations)
    checksums = rows.collect_tuples(
        means, "count(*)", *(f"sum({name}) * 10000" for name in MEAN_NAMES)
    )
    assert checksums == [(4790, 1_660_570_289, 1_212_878_733, 475_659_845)]

    clusters = fit_grouped_kmeans(
        resolve_incomplete(build_monthly_profiles(means))
    ).centroids.occupied()
    assert rows.collect_tuples(
        clusters.where("month = 1"), "cluster_id", "n_stations"
    ) == [(1, 37), (2, 28), (3, 35)]
    assert (
        sum(sum(centroid) for (centroid,) in rows.collect_tuples(clusters, "centroid"))
        * 10000
        == 101_677_869
    )

    assert (
        filter_pleasant_stations(
            compute_monthly_climate(select_period(observations, 1996)), MILD_CRITERIA
        ).count()
        == 56
    )
