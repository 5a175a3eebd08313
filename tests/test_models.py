"""Model tests: evaluate on held-out data and check that held-out data does not leak into training."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from balancete.models import (
    account_groups,
    filings,
    forecast,
    identities,
    profiles,
    queries,
    refiling_risk,
)
from balancete.operators import ledger, registry
from balancete.sources.tables import Tables
from tests.support import plain_analyses
from tests.support.builders import (
    CLAIMS_DESCRIPTION,
    make_insurer,
    line,
    make_lines_df,
    make_registry_df,
    make_snapshots_df,
    make_tax_id,
)
from tests.support.compare import STATEMENTS, assert_rows_equal, run_sql


def load_profile_matrix(data_dir: str):
    return plain_analyses.build_profile_matrix(
        run_sql(data_dir, STATEMENTS["insurer_expense_profiles"])
    )


def test_nearest_peers_are_top_five_by_cosine_similarity(spark, odd_dir):
    similarities = plain_analyses.pairwise_cosine_similarity(
        load_profile_matrix(odd_dir)
    )
    expected = [
        (key, rank, value)
        for key in similarities
        for rank, value in enumerate(similarities[key].nlargest(5), 1)
    ]
    assert_rows_equal(
        queries.nearest_peer_insurers(spark, odd_dir).drop("peer_reg_ans"), expected
    )


def test_segments_are_compact_and_insurers_are_assigned_to_nearest_centroid(
    spark, medium_dir
):
    shares = load_profile_matrix(medium_dir)
    result = (
        queries.segment_insurers(spark, medium_dir)
        .toPandas()
        .set_index("reg_ans")
        .loc[shares.index]
    )
    centroids = shares.groupby(result.segment).mean()
    distances = np.linalg.norm(shares.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == list(range(6))
    assert result.distance.values == pytest.approx(
        distances[np.arange(len(result)), result.segment], abs=1e-9
    )
    assert (distances.argmin(axis=1) == result.segment).mean() >= 0.9
    assert (result.distance**2).sum() <= 0.65 * (
        (shares - shares.mean()) ** 2
    ).values.sum()


def test_insurer_type_classifier_beats_baseline_without_label_leakage(
    spark, medium_dir
):
    result = queries.classify_insurer_kind(spark, medium_dir)
    labeled = result.toPandas().dropna(subset="modalidade")
    test_set = labeled[labeled.held_out]
    majority_class = labeled[~labeled.held_out].modalidade.mode()[0]
    assert (test_set.predicted == test_set.modalidade).mean() >= (
        test_set.modalidade == majority_class
    ).mean() + 0.15

    masked_label = F.when(F.col("reg_op").rlike("[05]$"), "?").otherwise(
        F.col("modalidade")
    )
    masked_registry_df = (
        Tables(spark, medium_dir).registry().withColumn("modalidade", masked_label)
    )
    masked_result = profiles.classify_insurer_types(
        queries.insurer_expense_profiles(spark, medium_dir), masked_registry_df
    )
    assert_rows_equal(
        masked_result.select("cnpj", "predicted"), result.select("cnpj", "predicted")
    )


def test_insurer_type_classifier_handles_thousands_of_rare_labels(spark):
    groups = {str(reg_ans): "41" if reg_ans < 2600 else "46" for reg_ans in range(2700)}
    shares_df = spark.createDataFrame(
        [(*pair, 1.0) for pair in groups.items()], ["reg_ans", "account_group", "share"]
    )
    insurers = [
        make_insurer(
            reg_ans,
            modalidade=f"stray {reg_ans}" if groups[reg_ans] == "41" else "usual",
        )
        for reg_ans in groups
    ]
    result = profiles.classify_insurer_types(
        shares_df, registry.clean_registry(make_registry_df(spark, *insurers))
    ).toPandas()
    assert len(result) == len(groups) and set(result.predicted) <= set(
        result[~result.held_out].modalidade
    )
    assert set(result[result.modalidade == "usual"].predicted) == {"usual"}


def test_oldest_quarters_affect_forecast(spark):
    recent_amounts = [100, 200] * 4
    histories = {
        "LOW": [10] * 4 + recent_amounts,
        "HIGH": [1000] * 4 + recent_amounts,
        "NEWEST": [1] * 13,
    }
    rows = [
        (name, "kind", str(2020 + i // 4), f"{i % 4 + 1}T", Decimal(amount))
        for name, amounts in histories.items()
        for i, amount in enumerate(amounts)
    ]
    schema = "razao_social string, modalidade string, ano string, trimestre string, valor_despesas decimal(15,2)"
    result = forecast.forecast_latest_quarter(spark.createDataFrame(rows, schema))
    forecasts = dict(result.select("razao_social", "forecast").collect())
    assert forecasts["LOW"] < forecasts["HIGH"]


def test_forecast_beats_naive_baseline_without_target_leakage(spark, medium_dir):
    result = queries.forecast_quarter_expense(spark, medium_dir)
    errors = [
        plain_analyses.median_relative_error(result.toPandas(), column)
        for column in ("forecast", "previous_total")
    ]
    assert errors[0] < errors[1]

    factor = F.when(F.col("ano") == "2025", -3).otherwise(1)
    facts_df = Tables(spark, medium_dir).fact_subtotals(["razao_social", "modalidade"])
    perturbed_result = forecast.forecast_latest_quarter(
        facts_df.withColumn("valor_despesas", F.col("valor_despesas") * factor)
    )
    assert_rows_equal(
        perturbed_result.drop("actual_total"), result.drop("actual_total")
    )


def test_infers_account_groups_for_latest_quarter(spark, medium_dir):
    result = queries.infer_account_group(spark, medium_dir).toPandas()
    test_set = result.dropna(subset="account_group")
    assert (test_set.predicted == test_set.account_group).mean() >= 0.95
    assert (result.groupby("descricao_gastos").predicted.nunique() == 1).all()


def test_classifies_misspelled_descriptions_without_training_on_latest_quarter(spark):
    # The typos and incorrect account codes are synthetic.
    accounts = {"41": CLAIMS_DESCRIPTION, "461": "Salários", "3": "Receitas"}
    train_lines = [
        line(cd_conta_contabil=code, descricao=text) for code, text in accounts.items()
    ]
    test_lines = [
        line(cd_conta_contabil="4.6", descricao="SALARIO"),
        line(descricao=None),
    ]
    test_lines += [
        line(quarter="2024/2T", cd_conta_contabil="99", descricao=text)
        for text in ("Recetas", CLAIMS_DESCRIPTION)
    ]
    result = account_groups.infer_groups(
        ledger.consolidate(make_lines_df(spark, *train_lines, *test_lines))
    )
    assert_rows_equal(
        result.select("account_group", "predicted"),
        [(None, "46"), ("99", "3"), ("99", "41")],
    )


def test_refiled_cases_have_higher_risk_scores(spark, large_dir):
    result = queries.predict_refilings(spark, large_dir).toPandas()
    assert set(result.ano + result.trimestre) == {"20244T", "20251T"}
    assert result.risk.between(0, 1).all()
    assert plain_analyses.roc_auc(result.refiled, result.risk) >= 0.7


def test_refiling_risk_ignores_refilings_of_held_out_quarters(spark, odd_dir):
    tables = Tables(spark, odd_dir)
    earlier_refilings_df = tables.ledger_refilings().where(F.col("ano") < "2024")
    result = refiling_risk.predict_refiling_risk(
        tables.ledger(), earlier_refilings_df, tables.registry()
    )
    assert_rows_equal(
        result.drop("refiled"),
        queries.predict_refilings(spark, odd_dir).drop("refiled"),
    )


def test_anomaly_score_flags_100x_volume_spike_but_not_large_insurers(spark):
    amounts = {
        (str(reg_ans), year): 10**reg_ans + year
        for reg_ans in range(3, 9)
        for year in range(2018, 2025)
    }
    amounts["4", 2021] *= 100
    lines = [
        line(reg_ans, str(amount), f"{year}/1T", data=f"{year}-01-01")
        for (reg_ans, year), amount in amounts.items()
    ]
    registry_df = registry.clean_registry(make_registry_df(spark, make_insurer("3")))
    ranked = (
        filings.score_anomalies(
            ledger.consolidate(make_lines_df(spark, *lines)), registry_df
        )
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in ranked] == list(range(1, len(amounts) + 1))
    assert (ranked[0].reg_ans, ranked[0].ano, ranked[0].reason) == (
        "4",
        "2021",
        "volume_shift",
    )
    assert ranked[1].score < 1 < ranked[0].score


def test_injected_anomalies_rank_above_sample_filings(spark, medium_dir):
    # Inject anomalies into 2% of filings: scale the amounts by 100 or move the date to another year.
    tables = Tables(spark, medium_dir)
    bucket = F.pmod(F.xxhash64("reg_ans", "ano", "trimestre"), 100)
    perturbed_columns = {
        "valor_despesas": F.col("valor_despesas")
        * F.when(bucket == 0, 100).otherwise(1),
        "data": F.when(bucket == 1, date(2001, 1, 1)).otherwise(F.col("data")),
    }
    scored_df = filings.score_anomalies(
        tables.ledger().withColumns(perturbed_columns), tables.registry()
    )
    result = scored_df.withColumn("planted", bucket < 2).toPandas()
    assert result.planted.sum() > 30
    assert plain_analyses.roc_auc(result.planted, result.score) >= 0.95


def test_identity_resolution_links_most_mutated_records_without_false_merges(spark):
    # Each current record is synthesized by applying one or two mutations to a snapshot record.
    rng = random.Random(0)
    snapshot_rows = []
    current_rows = []
    for company in range(400):
        cnpj = make_tax_id(rng.randrange(10**7, 10**8))
        pos = rng.randrange(8)
        snapshot_rows.append(
            make_insurer(
                str(company),
                f"SAUDE {company // 2}",
                cnpj=cnpj,
                downloaded_on=date(2022, 1, 1),
            )
        )
        mutations = [
            {"razao_social": f"NOVA {company}"},
            {"razao_social": f"Saúde {company // 2}"},
            {"registro_operadora": str(company + 1000)},
            {"cnpj": cnpj[:pos] + cnpj[pos + 1 :]},
            {"cnpj": cnpj[:pos] + cnpj[pos + 1] + cnpj[pos] + cnpj[pos + 2 :]},
        ]
        current_rows.append(
            snapshot_rows[-1]
            | rng.choice(mutations)
            | (rng.choice(mutations) if rng.random() < 0.1 else {})
        )
    result = identities.resolve_identities(
        make_registry_df(spark, *current_rows), make_snapshots_df(spark, *snapshot_rows)
    ).toPandas()
    true_ids = result.reg_op.astype(int) % 1000
    assert (result.groupby(true_ids).company_id.nunique() == 1).mean() >= 0.93
    assert (true_ids.groupby(result.company_id).nunique() == 1).all()


def test_identity_resolution_links_renames_reregistrations_and_typos_but_not_name_only_matches(
    spark,
):
    # The mistyped and placeholder tax IDs are synthetic.
    tax_id = make_tax_id(12345678)
    snapshot_rows = [
        make_insurer("5", "ALFA", cnpj=tax_id, downloaded_on=date(2022, 1, 1))
    ]
    same_company = [
        make_insurer("5", "ALFA NOVA", cnpj=tax_id),
        make_insurer("2", "Alfa Nová", cnpj=tax_id, data_registro_ans="2024-01-01"),
        make_insurer("3", "ALFA NOVA", cnpj=tax_id[1:]),
        make_insurer("2", None, cnpj=tax_id[1] + tax_id[0] + tax_id[2:]),
    ]
    other_companies = [
        make_insurer("6", "ALFA"),
        make_insurer("5", "BETA", cnpj=make_tax_id(99)),
        make_insurer(None, None),
    ]
    other_companies += [
        make_insurer(reg_op, "GAMA", cnpj="1" * 14) for reg_op in ("7", "8")
    ]

    before = identities.resolve_identities(
        make_registry_df(spark), make_snapshots_df(spark, *snapshot_rows)
    ).first()
    after = identities.resolve_identities(
        make_registry_df(spark, *same_company, *other_companies),
        make_snapshots_df(spark, *snapshot_rows),
    )
    companies = {row.company_id: row for row in after.collect()}
    assert len(companies) == 1 + len(other_companies)
    company = companies[before.company_id]
    assert (company.n_records, company.company_reg_op, company.company_cnpj) == (
        5,
        "2",
        tax_id,
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.segment_insurers, "distance"),
        (queries.forecast_quarter_expense, "forecast"),
        (queries.score_filing_anomalies, "score"),
    ],
)
def test_outputs_are_finite_on_edge_case_rows(spark, odd_dir, query, column):
    values = query(spark, odd_dir).toPandas()[column]
    assert len(values) and np.isfinite(values).all()
