"""Property checks for jobs whose results cannot be expressed in SQL, using brute-force in-memory references."""

import csv
import io
import math
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from shutterwatch import census
from shutterwatch.learning.catalog import MODEL_NAMES
from shutterwatch.plans.cleaning_sql import BUILT_PANEL
from shutterwatch.plans.trends_sql import CLOSURE_CASES
from tests.helpers import exact_shapley, fit_newton_logistic, run_sql

Check = Callable[[pd.DataFrame, "Tables"], None]
CHECKS: dict[str, Check] = {}

# Exact attributions for all rows are quadratic in the number of distinct vectors, so skip them above this limit.
_MAX_ENUMERABLE_VECTORS = 400


def register_check(*jobs: str) -> Callable[[Check], Check]:
    def register(check: Check) -> Check:
        CHECKS.update(dict.fromkeys(jobs, check))
        return check

    return register


def rank_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels == 1].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def predict_linear(vectors, weights: np.ndarray) -> np.ndarray:
    return (np.asarray(vectors) * weights[:-1]).sum(axis=1) + weights[-1]


def exact_shapley_matrix(
    log_odds: Callable[[np.ndarray], np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Compute exact Shapley values for each row, using all rows as the background set.

    For each pair of rows, coalitions only include the features on which they differ.
    """
    vectors, inverse, counts = np.unique(
        rows, axis=0, return_inverse=True, return_counts=True
    )
    differs = vectors[:, None] != vectors
    phi = np.zeros(vectors.shape)
    for size in range(1, differs.sum(axis=2).max() + 1):
        row_idx, background_idx = np.nonzero(differs.sum(axis=2) == size)
        players = np.nonzero(differs[row_idx, background_idx])[1].reshape(-1, size)
        for coalition in (
            (np.arange(2**size)[:, None] >> np.arange(size) & 1).astype(bool)
            if len(row_idx)
            else ()
        ):
            masked = vectors[background_idx]
            coalition_size = coalition.sum()
            np.put_along_axis(
                masked,
                players[:, coalition],
                vectors[row_idx[:, None], players[:, coalition]],
                axis=1,
            )
            payoffs = (
                logistic(log_odds(masked))
                * counts[background_idx]
                / len(rows)
                / math.comb(size, coalition_size)
            )
            weights = np.where(
                coalition,
                1 / max(coalition_size, 1),
                -1 / max(size - coalition_size, 1),
            )
            np.add.at(phi, (row_idx[:, None], players), payoffs[:, None] * weights)
    return phi[inverse]


class Tables:
    """Input tables loaded with pandas, with features built independently of the library."""

    def __init__(self, folder: str):
        self.folder, self._attributions = folder, {}
        self.panel = panel = (
            self.read("premises_panel").set_index("row_id").sort_index()
        )
        numeric_features = panel[["renta_media", "total_poblacion"]]
        is_labelled = panel["fecha_reporte"].notna() & panel["actividad"].isin([0, 1])
        self.rows = rows = panel[
            is_labelled & np.isfinite(numeric_features).all(axis=1)
        ]
        names = list(numeric_features)
        for column in ("desc_barrio_local", "desc_tipo_acceso_local", "desc_seccion"):
            if panel[column].nunique() <= 30:
                names += [
                    f"{column}_{level}"
                    for level in sorted(panel[column].dropna().unique())[1:]
                ]
        self.raw = self.features(names)
        self.is_train = rows["fecha_reporte"] < 202401
        scaled = self.scaled_on(self.is_train)
        self.train, self.test = scaled[self.is_train], scaled[~self.is_train]
        self.train_labels, self.test_labels = (
            rows["actividad"][self.is_train],
            rows["actividad"][~self.is_train],
        )

    def read(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(f"{self.folder}/{name}.parquet")

    def features(self, names) -> pd.DataFrame:
        levels = pd.DataFrame(
            {
                column: f"{column}_" + self.rows[column]
                for column in self.rows.filter(like="desc_")
            }
        )
        return pd.DataFrame(
            {name: self.rows.get(name, (levels == name).any(axis=1)) for name in names}
        ).astype(float)

    def scaled_on(self, fit_mask: pd.Series) -> pd.DataFrame:
        return (self.raw - self.raw[fit_mask].mean()) / self.raw[fit_mask].std(
            ddof=0
        ).replace(0, 1)

    def weights(self, names=slice(None), ridge: float = 1.0) -> np.ndarray:
        return fit_newton_logistic(
            self.train.loc[:, names].to_numpy(), self.train_labels.to_numpy(), ridge
        )

    def logistic_test_auc(self, names: list[str]) -> float:
        return rank_auc(
            self.test_labels, predict_linear(self.test[names], self.weights(names))
        )

    def z_values(self, names: list[str]) -> np.ndarray:
        weights = self.weights(names, ridge=0.0)
        design = self.train[names].assign(intercept=1).to_numpy()
        p = logistic(design @ weights)
        return weights / np.sqrt(
            np.linalg.inv((design.T * p * (1 - p)) @ design).diagonal()
        )

    @cached_property
    def baseline_auc(self) -> float:
        rates = self.train_labels.groupby(self.rows["desc_seccion"]).mean()
        scores = (
            self.rows["desc_seccion"][~self.is_train]
            .map(rates)
            .fillna(self.train_labels.mean())
        )
        return rank_auc(self.test_labels, scores)

    @cached_property
    def strongest_feature(self) -> str:
        return self.train.mul(self.train_labels, axis=0).sum().abs().idxmax()

    @cached_property
    def estimable(self) -> list[str]:
        non_constant = self.train.loc[:, self.train.std() > 0]
        is_collinear = (np.tril(non_constant.corr().abs(), -1) > 0.95).any(axis=1)
        candidates = non_constant.columns[~is_collinear]
        return [
            name
            for name in candidates
            if self.train_labels[self.raw[name] != 0].nunique() == 2
        ]

    @cached_property
    def latest_lists(self) -> dict[str, list[str]]:
        entries = (
            self.read("feature_lists")
            .query("run_id == run_id.max()")
            .sort_values("list_pos")
        )
        valid_entries = entries[entries["feature"].isin(self.raw.columns)]
        return {
            method: list(group["feature"].unique())
            for method, group in valid_entries.groupby("method_name")
        }

    def saved_model(
        self, name: str
    ) -> tuple[Callable[[np.ndarray], np.ndarray], pd.DataFrame]:
        """Return a saved model's log-odds function and its feature matrix for all valid rows."""
        components = self.read(
            "booster_leaves" if name == "booster" else "network_units"
        )
        feature_refs = (
            components["path_tests" if name == "booster" else "in_weights"]
            .explode()
            .dropna()
        )
        names = sorted({ref["feature"] for ref in feature_refs})

        def eval_leaf(leaf, values: dict) -> np.ndarray:
            masks = (
                (values[split["feature"]] > split["threshold"]) == split["is_above"]
                for split in leaf.path_tests
            )
            return leaf.leaf_value * math.prod(masks, start=True)

        def eval_unit(unit, values: dict) -> np.ndarray:
            weighted_sum = sum(
                edge["weight"] * values[edge["feature"]] for edge in unit.in_weights
            )
            return unit.out_weight * np.maximum(0, unit.bias + weighted_sum)

        def log_odds(vectors: np.ndarray) -> np.ndarray:
            df = pd.DataFrame(vectors, columns=names)
            values = {
                column: series.to_numpy()
                for column, series in df.drop_duplicates().items()
            }
            logits = sum(
                (eval_leaf if name == "booster" else eval_unit)(row, values)
                for row in components.itertuples()
            )
            return logits[df.groupby(names, sort=False).ngroup()]

        return log_odds, self.features(names)

    def exact_attributions(self, name: str) -> pd.DataFrame:
        """Compute Shapley values of a saved model's probability for the test rows by enumerating all coalitions."""
        if name not in self._attributions:
            log_odds, features = self.saved_model(name)
            test = features[~self.is_train]
            phi = exact_shapley_matrix(log_odds, test.to_numpy())
            self._attributions[name] = pd.DataFrame(phi, test.index, test.columns)
        return self._attributions[name]

    @cached_property
    def csv_texts(self) -> dict[int, pd.DataFrame]:
        """The archive's well-formed CSV files, parsed with the standard library and keyed by file ID."""
        field = r'(?:"(?:[^"]|"")*+"|[^",\n]*+)'
        files = {}
        for file in self.read("csv_files").sort_values("file_id").itertuples():
            encoding = "latin-1" if file.file_charset == "iso-8859-1" else "utf-8-sig"
            text = file.file_bytes.decode(encoding, "surrogateescape")
            if re.search("[\udc80-\udcff]", text) or not re.fullmatch(
                rf"{field}(?:(?:,|\r?\n){field})*+", text
            ):
                continue
            header, *rows = [
                row for row in csv.reader(io.StringIO(text, newline="\n")) if row
            ] or [[]]
            if header and len(set(header)) == len(header) >= max(
                map(len, rows), default=0
            ):
                rows = [row + [""] * (len(header) - len(row)) for row in rows]
                df = pd.DataFrame(rows, range(1, len(rows) + 1), header, dtype=object)
                files[file.file_id] = df.mask(
                    df.isin(["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None"])
                )
        return files

    @cached_property
    def csv_table(self) -> pd.DataFrame:
        """The parsed CSV files as one table with inferred types, indexed by file ID and record number."""

        def infer_and_cast(column: pd.Series) -> pd.Series:
            values = column.dropna().astype(str).str.strip(" ")
            if len(values) and values.str.fullmatch(r"[+-]?[0-9]+").all():
                return values.map(int).astype("Int64").reindex(column.index)
            is_decimal = values.str.fullmatch(
                r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|-?inf"
            ).all()
            return column.astype(float) if is_decimal else column

        raw_df = pd.concat(self.csv_texts, names=["file_id", "record_no"])
        return pd.DataFrame(
            {name: infer_and_cast(column) for name, column in raw_df.items()}
        )

    def nearest(self, row_id: int, k: int) -> pd.Series:
        return np.sqrt(
            ((self.train - self.test.loc[row_id]) ** 2).sum(axis=1)
        ).sort_values(kind="stable")[:k]

    def some_test_ids(self, count: int) -> pd.Index:
        return self.test.sample(min(count, len(self.test)), random_state=0).index


def assert_ranked(
    result: pd.DataFrame, rank_col: str, value_col: str, name_col: str = "feature"
) -> None:
    assert list(
        result.sort_values([value_col, name_col], ascending=[False, True])[rank_col]
    ) == list(range(1, len(result) + 1))


def assert_uniform_over_time(sample: pd.DataFrame, candidates: pd.DataFrame) -> None:
    expected = (
        candidates["fecha_reporte"].value_counts() * len(sample) / len(candidates)
    )
    actual = (
        candidates.loc[sample["row_id"], "fecha_reporte"]
        .value_counts()
        .reindex(expected.index, fill_value=0)
    )
    assert sample["row_id"].is_unique
    assert ((actual - expected).abs() <= 5 * np.sqrt(expected) + 3).all()


@register_check("approx_column_profile")
def column_sketches(result, tables):
    panel = tables.panel.reset_index().replace([np.inf, -np.inf], np.nan)
    assert list(result["column_name"]) == list(panel)
    for row in result.itertuples():
        values = panel[row.column_name].dropna()
        assert row.value_count == len(values)
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for quantile, estimate in (
            {0.01: row.p01, 0.5: row.p50, 0.99: row.p99}.items()
            if pd.notna(row.p50)
            else ()
        ):
            tolerance = 0.005 + 1 / len(values)
            assert (
                (values < estimate).mean() - tolerance
                <= quantile
                <= (values <= estimate).mean() + tolerance
            )


@register_check("sample_exact")
def uniform_samples(result, tables):
    assert result["sample_name"].nunique() == 4
    for name, sample in result.groupby("sample_name"):
        candidates = tables.panel.query(
            "fecha_reporte < 202401" if "train" in name else "fecha_reporte >= 202401"
        )
        assert len(sample) == min(int(name.split("_")[1]), len(candidates))
        assert_uniform_over_time(sample, candidates)


@register_check("sample_half")
def half_sample(result, tables):
    candidates = tables.panel.query("fecha_reporte < 202401")
    assert sorted(result["row_id"]) == list(candidates.index)
    assert result["in_sample"].sum() == pytest.approx(
        len(result) / 2, abs=2.5 * math.sqrt(len(result))
    )
    assert_uniform_over_time(result[result["in_sample"]], candidates)


@register_check("sample_stratified")
def stratified_samples(result, tables):
    candidates = tables.panel.query("fecha_reporte < 202401 and actividad in (0, 1)")
    assert result["sample_size"].nunique() == 4
    for size, sample in result.groupby("sample_size"):
        assert len(sample) == min(size, len(candidates))
        assert (
            abs(
                sample["actividad"].sum() - len(sample) * candidates["actividad"].mean()
            )
            <= 0.5
        )
        assert_uniform_over_time(sample, candidates)


@register_check("stratified_folds")
def balanced_folds(result, tables):
    candidates = tables.panel.query("fecha_reporte < 202401 and actividad in (0, 1)")
    sizes = pd.crosstab(result["fold"], result["actividad"]).assign(
        total=result["fold"].value_counts()
    )
    assert (sorted(result["row_id"]), list(sizes.index)) == (
        list(candidates.index),
        [0, 1, 2, 3, 4],
    )
    assert (sizes.max() - sizes.min() <= 1).all()
    for _, fold in result.groupby("fold"):
        assert_uniform_over_time(fold, candidates)


@register_check("nearest_neighbours", "approx_nearest_neighbours")
def near_training_rows(result, tables):
    assert len(result) == 5 * len(tables.test)
    neighbours_by_row = result.sort_values("neighbour_rank").groupby("row_id")
    top_k_hits = []
    for row_id in tables.some_test_ids(150):
        neighbours = neighbours_by_row.get_group(row_id)
        exact = tables.nearest(row_id, len(tables.train))
        assert_allclose(
            neighbours["distance"], exact[neighbours["neighbour_id"]], atol=1e-9
        )
        top_k_hits += list(neighbours["distance"] <= exact.iloc[4] + 1e-9)
        if "neighbour_label" in result:
            assert list(neighbours["neighbour_id"]) == list(exact.index[:5])
            assert_array_equal(
                neighbours["neighbour_label"], tables.train_labels[exact.index[:5]]
            )
    assert np.mean(top_k_hits) >= 0.9


def assert_good_predictions(
    result: pd.DataFrame, tables: Tables, auc_tol: float, cutoff: float = 0.5
) -> pd.Series:
    result = result.set_index("row_id").sort_index()
    assert result["actividad"].to_dict() == tables.test_labels.to_dict()
    assert_array_equal(result["prediction"], result["score"] > cutoff)
    assert cutoff == 0 or result["score"].between(0, 1).all()
    assert len(tables.test.assign(score=result["score"]).drop_duplicates()) == len(
        tables.test.drop_duplicates()
    )
    assert (
        rank_auc(result["actividad"], result["score"]) >= tables.baseline_auc - auc_tol
    )
    return result["score"]


@register_check("fit_boosted_trees", "fit_random_forest", "fit_mlp")
def flexible_model(result, tables):
    assert_good_predictions(result, tables, 0.1)


@register_check("fit_decision_tree")
def single_tree(result, tables):
    assert_good_predictions(result, tables, 0.15)


@register_check("fit_logistic")
def logistic_optimum(result, tables):
    expected = logistic(
        predict_linear(tables.test, tables.weights(ridge=1 / result["best_c"][0]))
    )
    assert_allclose(assert_good_predictions(result, tables, 0.05), expected, atol=1e-6)


def assert_linear_in(inputs: pd.DataFrame, values: pd.Series) -> None:
    design = inputs.assign(intercept=1).to_numpy()
    assert_allclose(design @ np.linalg.lstsq(design, values)[0], values, atol=1e-8)


@register_check("fit_linear_svm")
def linear_margins(result, tables):
    assert_linear_in(
        tables.test, assert_good_predictions(result, tables, 0.15, cutoff=0)
    )


@register_check("fit_knn")
def neighbour_votes(result, tables):
    scores = assert_good_predictions(result, tables, 0.15)
    for row_id in tables.some_test_ids(100):
        distances = tables.nearest(row_id, result["best_k"][0])
        weights = distances == 0 if distances.min() == 0 else 1 / distances
        assert scores[row_id] == pytest.approx(
            np.average(tables.train_labels[distances.index], weights=weights)
        )


@register_check("fit_voting")
def soft_votes(result, tables):
    assert_good_predictions(result, tables, 0.1)
    assert_allclose(result["score"], result.filter(like="_score") @ [3, 2, 1] / 6)


@register_check("fit_stacking")
def stacked_scores(result, tables):
    assert_good_predictions(result, tables, 0.1)
    assert_linear_in(
        result.filter(like="_score"), np.log(result["score"] / (1 - result["score"]))
    )


@register_check("train_all_models")
def nine_models(result, tables):
    assert set(result["model_name"]) == set(MODEL_NAMES)
    for name, predictions in result.groupby("model_name"):
        assert_good_predictions(
            predictions, tables, 0.15, cutoff=0 if name == "svm" else 0.5
        )


@register_check("model_store_reload")
def unchanged_scores(result, tables):
    assert len(result) == 3 * len(tables.test)
    assert_array_equal(result["score_before"], result["score_after"])
    for _, scores in result.groupby("model_name"):
        assert (
            rank_auc(tables.test_labels[scores["row_id"]], scores["score_after"])
            >= tables.baseline_auc - 0.15
        )


@register_check("cross_validate")
def fold_measures(result, tables):
    folds = result.groupby("metric")
    log_odds = predict_linear(tables.train, tables.weights())
    assert folds["fold_rows"].sum().to_list() == [len(tables.train)] * 5
    assert_allclose(
        folds["sd_value"].first(), folds["fold_value"].std(ddof=0), atol=1e-12
    )
    train_metrics = [
        np.mean((log_odds > 0) == tables.train_labels),
        rank_auc(tables.train_labels, log_odds),
    ]
    assert_allclose(
        folds["mean_value"].first()[["accuracy", "roc_auc"]], train_metrics, atol=0.02
    )


@register_check("tune_grid")
def forest_candidates(result, tables):
    result = result.sort_values(["max_depth", "tree_count"])
    positive_rate = tables.train_labels.mean()
    assert result[["max_depth", "tree_count"]].to_numpy().tolist() == [
        [5, 100],
        [5, 150],
        [10, 100],
        [10, 150],
    ]
    assert_allclose(result["mean_f1"], np.stack(result["fold_f1"]).mean(axis=1))
    assert list(result.index[result["is_best"]]) == [result["mean_f1"].idxmax()]
    assert result["mean_f1"].max() >= 2 * positive_rate / (1 + positive_rate) - 0.02


@register_check("logistic_coefficients")
def penalised_weights(result, tables):
    assert list(result["term"]) == [*tables.raw, "intercept"]
    assert_allclose(result["coefficient"], tables.weights(), atol=1e-6)


@register_check("yearly_backtest")
def years_in_turn(result, tables):
    years = tables.rows["fecha_reporte"] // 100
    labels = tables.rows["actividad"]
    assert list(result["test_year"]) == sorted(years.unique())[1:]
    for row in result.itertuples():
        is_train = years < row.test_year
        is_test = years == row.test_year
        scaled = tables.scaled_on(is_train).to_numpy()
        log_odds = predict_linear(
            scaled[is_test],
            fit_newton_logistic(
                scaled[is_train], labels[is_train].to_numpy(), ridge=1.0
            ),
        )
        y_true = labels[is_test]
        expected = (
            is_train.sum(),
            is_test.sum(),
            np.mean((log_odds > 0) == y_true),
            rank_auc(y_true, log_odds),
        )
        assert row[2:] == pytest.approx(expected, abs=1e-9)


@register_check("decision_tree_nodes")
def tree_top(result, tables):
    nodes = result.set_index("node_path")
    rows_by_path = {"T": tables.raw[tables.is_train]}
    for path, node in nodes.sort_values("node_depth").iterrows():
        rows = rows_by_path.pop(path)
        labels = tables.train_labels[rows.index]
        assert (node.inactive_rows, node.active_rows) == (
            (labels == 0).sum(),
            labels.sum(),
        )
        assert node.gini == pytest.approx(2 * labels.mean() * (1 - labels.mean()))
        if node.feature is not None:
            is_above = rows[node.feature] > node.threshold
            rows_by_path |= {f"{path}L": rows[~is_above], f"{path}R": rows[is_above]}
            split_gini = (
                2 * (labels - labels.groupby(is_above).transform("mean")).pow(2).mean()
            )
            for name in rows if len(rows) >= 1000 else ():
                positives, count = (
                    labels.groupby(rows[name])
                    .agg(["sum", "size"])
                    .cumsum()
                    .to_numpy()[:-1]
                    .T
                )
                purities = positives**2 / count + (labels.sum() - positives) ** 2 / (
                    len(rows) - count
                )
                assert (
                    split_gini <= 2 * (labels.sum() - purities) / len(rows) + 0.01
                ).all()
    assert len(nodes) > 1 and not rows_by_path


@register_check("approx_roc_curve")
def thinned_curves(result, tables):
    holdout = tables.read("holdout_scores").query("actividad in (0, 1)")
    holdout = holdout[np.isfinite(holdout["score"])]
    assert set(result["model_name"]) == set(holdout["model_name"])
    for name, cases in holdout.groupby("model_name"):
        curve, scores = result[result["model_name"] == name], cases["score"].to_numpy()
        assert len(curve) <= 1000 and curve["threshold"].min() == scores.min()
        for rate, label in (("tpr", 1), ("fpr", 0)):
            expected = [
                np.mean(scores[cases["actividad"] == label] >= threshold)
                for threshold in curve["threshold"]
            ]
            assert_allclose(curve[rate], expected)
        assert_allclose(
            curve["approx_auc"], rank_auc(cases["actividad"], scores), atol=0.002
        )


def assert_additive(
    result: pd.DataFrame, features: pd.DataFrame, outputs: np.ndarray
) -> pd.DataFrame:
    phi, values = (
        result.pivot(index="row_id", columns="feature", values=name)
        for name in ("phi", "feature_value")
    )
    assert_array_equal(values, features)
    assert_allclose(phi.sum(axis=1) + result["base_value"][0], outputs, atol=1e-10)
    return phi


@register_check("tree_shapley_values")
def exact_attributions(result, tables):
    log_odds, features = tables.saved_model("booster")
    assert result["base_value"].unique() == pytest.approx(
        [log_odds(features[tables.is_train]).mean()], abs=1e-10
    )
    assert_additive(
        result, features[~tables.is_train], log_odds(features[~tables.is_train])
    )


@register_check("shapley_importance")
def attribution_summary(result, tables):
    log_odds, features = tables.saved_model("booster")
    shift = (
        log_odds(features[~tables.is_train]).mean()
        - log_odds(features[tables.is_train]).mean()
    )
    assert sorted(result["feature"]) == list(features)
    assert result["mean_shap"].sum() == pytest.approx(shift, abs=1e-10)
    assert_ranked(result, "importance_rank", "mean_abs_shap")


@register_check("top_case_explanation")
def leading_case(result, tables):
    log_odds, features = tables.saved_model("booster")
    case = features[~tables.is_train].drop_duplicates().loc[result["row_id"].unique()]
    assert_additive(result, case, log_odds(case))
    assert result["total_abs_phi"][0] == pytest.approx(result["phi"].abs().sum())
    assert_ranked(result.assign(size=result["phi"].abs()), "contribution_rank", "size")


@register_check("shapley_summary")
def one_line(result, tables):
    (summary,), (log_odds, features) = result.itertuples(), tables.saved_model(
        "booster"
    )
    assert (summary.explained_rows, summary.feature_count) == features[
        ~tables.is_train
    ].shape
    lower_bound = np.abs(
        log_odds(features[~tables.is_train]) - summary.base_value
    ).sum()
    assert (
        lower_bound
        <= summary.total_abs_phi
        <= summary.top_impact * summary.explained_rows * summary.feature_count
    )


@register_check("partial_dependence")
def swept_features(result, tables):
    log_odds, features = tables.saved_model("booster")
    test = features[~tables.is_train]
    assert result["feature"].nunique() == 5
    for name, curve in result.sort_values("grid_pos").groupby("feature"):
        grid = (
            [0, 1]
            if name.startswith("desc_")
            else np.linspace(test[name].min(), test[name].max(), 100)
        )
        assert_array_equal(curve["grid_value"], grid)
        expected = [
            logistic(log_odds(test.assign(**{name: value}))).mean() for value in grid
        ]
        assert_allclose(curve["mean_score"], expected, atol=1e-10)


@register_check("network_shapley_values")
def estimated_attributions(result, tables):
    log_odds, features = tables.saved_model("network")
    test = features[~tables.is_train]
    phi = assert_additive(result, test, logistic(log_odds(test)))
    assert result["base_value"][0] == pytest.approx(
        logistic(log_odds(test)).mean(), abs=0.002
    )
    for row_id in tables.some_test_ids(2):
        exact = exact_shapley(
            lambda masked: logistic(log_odds(masked)),
            test.loc[row_id].to_numpy(),
            test.to_numpy(),
        )
        assert (phi.loc[row_id] - exact).abs().mean() < 0.005
    if len(test.drop_duplicates()) <= _MAX_ENUMERABLE_VECTORS:
        errors = (phi - tables.exact_attributions("network")).abs().to_numpy()
        assert errors.mean() < 0.002 and np.quantile(errors, 0.99) < 0.01


@register_check("exact_shapley_values")
def enumerated_attributions(result, tables):
    log_odds, features = tables.saved_model("network")
    test = features[~tables.is_train]
    phi = assert_additive(result, test, logistic(log_odds(test)))
    assert result["base_value"].unique() == pytest.approx(
        [logistic(log_odds(test)).mean()], abs=1e-12
    )
    for row_id in tables.some_test_ids(2):
        exact = exact_shapley(
            lambda masked: logistic(log_odds(masked)),
            test.loc[row_id].to_numpy(),
            test.to_numpy(),
        )
        assert_allclose(phi.loc[row_id], exact, atol=1e-10)
    if len(test.drop_duplicates()) <= _MAX_ENUMERABLE_VECTORS:
        assert_allclose(phi, tables.exact_attributions("network"), atol=1e-10)


@register_check("spark_booster_shapley_values")
def attributions_of_a_spark_booster(result, tables):
    scores = result.groupby("row_id")["score"].first()
    features = tables.raw[~tables.is_train].sort_index(axis=1)
    phi = assert_additive(result, features, np.log(scores / (1 - scores)))
    assert phi.abs().mean().idxmax() == tables.strongest_feature
    assert (phi[tables.train.columns[tables.train.std() == 0]] == 0).all(axis=None)


@register_check("tune_with_cross_validator")
def validated_strengths(result, tables):
    assert list(result["mean_auc"][result["is_best"]]) == [result["mean_auc"].max()]
    for row in result.itertuples():
        train_auc = rank_auc(
            tables.train_labels,
            predict_linear(tables.train, tables.weights(ridge=1 / row.c)),
        )
        assert (
            row.mean_auc == pytest.approx(train_auc, abs=0.02) and 0 < row.sd_auc < 0.05
        )


@register_check("forecast_closures")
def closure_risks(result, tables):
    cases = (
        run_sql(tables.folder, CLOSURE_CASES)
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    is_train = cases.pop("is_train")
    is_test = cases["fecha_reporte"] >= 202401
    actual = result.set_index("row_id")
    pd.testing.assert_frame_equal(actual.sort_index()[list(cases)], cases[is_test])
    assert set(actual["train_cases"]) == {is_train.sum()}
    raw = cases[["months_seen", "active_share", "open_streak"]].join(tables.raw)
    scaled = (raw - raw[is_train].mean()) / raw[is_train].std(ddof=0).replace(0, 1)
    weights = fit_newton_logistic(
        scaled[is_train].to_numpy(), cases["closes"][is_train].to_numpy(), 1.0
    )
    assert_allclose(
        actual["risk"].sort_index(),
        logistic(predict_linear(scaled[is_test], weights)),
        atol=1e-6,
    )


@register_check("quick_shapley_ranking", "explain_best_model")
def estimated_ranking(result, tables):
    _, features = tables.saved_model(
        result["model_name"][0] if "model_name" in result else "network"
    )
    assert sorted(result["feature"]) == list(features)
    assert_ranked(result, "importance_rank", "mean_abs_shap")
    assert (
        result.set_index("importance_rank")["feature"][1]
        == "desc_seccion_sin actividad declarada"
    )
    if "model_name" in result:
        assert_allclose(result["mean_shap"], 0, atol=0.02)
    else:
        assert result["explained_rows"][0] == min(1000, len(tables.test))
    if len(features[~tables.is_train].drop_duplicates()) <= _MAX_ENUMERABLE_VECTORS:
        exact = tables.exact_attributions(
            result["model_name"][0] if "model_name" in result else "network"
        )
        exact = exact[result["feature"]]
        if "model_name" in result:
            assert_allclose(result["mean_abs_shap"], exact.abs().mean(), atol=0.003)
            assert_allclose(result["std_shap"], exact.std(ddof=0), atol=0.003)
        else:
            assert_allclose(
                result["mean_abs_shap"], exact.abs().mean(), rtol=0.25, atol=0.01
            )


def infer_column_types(table: pd.DataFrame) -> dict[str, tuple[str, int]]:
    def classify_column(name: str, column: pd.Series) -> tuple[str, int]:
        is_text = not pd.api.types.is_numeric_dtype(column)
        if name in census.CATEGORICAL_COLUMNS and is_text and column.nunique() <= 30:
            return "encoded", max(column.nunique() - 1, 0)
        has_prefix = name.startswith(census.LEAKY_PREFIXES)
        reasons = (
            name in census.LEAKY_COLUMNS,
            has_prefix,
            "distrito" in name.lower(),
            is_text,
        )
        return (
            (("listed", "prefix", "district", "text")[reasons.index(True)], 0)
            if any(reasons)
            else ("numeric", 1)
        )

    return {name: classify_column(name, column) for name, column in table.items()}


@register_check("closure_watchlist")
def ranked_premises(result, tables):
    panel = (
        run_sql(tables.folder, BUILT_PANEL)
        .to_pandas()
        .sort_values(["fecha_reporte", "row_id"])
    )
    log_odds, features = tables.saved_model("booster")
    scorable = panel.dropna(subset=["renta_media", "total_poblacion"])
    names = list(features)
    levels = pd.DataFrame(
        {
            column: f"{column}_" + scorable[column]
            for column in (census.ACCESS, census.SECTION)
        }
    )
    vectors = pd.DataFrame(
        {name: scorable.get(name, (levels == name).any(axis=1)) for name in names}
    ).astype(float)
    latest = panel.dropna(subset=["id_local", "fecha_reporte"]).drop_duplicates(
        "id_local", keep="last"
    )
    expected = latest[latest.index.isin(scorable.index)].query(
        "fecha_reporte >= 202401 and actividad == 1"
    )
    expected = expected.assign(
        odds=log_odds(vectors.loc[expected.index].to_numpy())
    ).sort_values(["odds", "id_local"])
    actual = result.set_index("id_local").loc[expected["id_local"]]
    assert len(result) == len(expected) > 0
    assert_array_equal(actual["row_id"], expected["row_id"])
    assert_allclose(actual["risk"], 1 - logistic(expected["odds"]), atol=1e-12)
    assert_array_equal(
        actual["risk_rank"],
        expected.groupby("id_distrito_local", dropna=False).cumcount() + 1,
    )

    # Shapley values are additive across leaves, so enumerate only the few features on each leaf's path.
    top_vector = vectors.loc[expected.index[0]]
    phi = pd.Series(0.0, names)
    for leaf in tables.read("booster_leaves").itertuples():
        if path_features := sorted({split["feature"] for split in leaf.path_tests}):
            splits = [
                (
                    path_features.index(split["feature"]),
                    split["threshold"],
                    split["is_above"],
                )
                for split in leaf.path_tests
            ]
            phi[path_features] += leaf.leaf_value * exact_shapley(
                lambda masked, splits=splits: math.prod(
                    (masked[:, i] > threshold) == is_above
                    for i, threshold, is_above in splits
                ),
                top_vector[path_features].to_numpy(),
                vectors.loc[
                    scorable["fecha_reporte"] < 202401, path_features
                ].to_numpy(),
            )
    assert tuple(actual[["main_reason", "reason_phi"]].iloc[0]) == (
        phi.idxmin(),
        pytest.approx(phi.min(), abs=1e-9),
    )
