"""Single-machine reference implementations for results that cannot be expressed in SQL."""

import numpy as np
import pandas as pd

from wearline.schema import CHANNELS

CHANNELS = list(CHANNELS)
ENGINE_KEY = ["subset", "unit"]


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def with_rul(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(rul=df.groupby(ENGINE_KEY).cycle.transform("max") - df.cycle)


def with_features(
    df: pd.DataFrame, order_by: list[str], window: int = 5
) -> tuple[pd.DataFrame, np.ndarray]:
    """Return the rows sorted by engine and `order_by`, and their 72 zero-filled features, computed per window frame."""
    df = df.sort_values([*ENGINE_KEY, *order_by]).reset_index(drop=True)
    values = df[CHANNELS].to_numpy(float)
    n_preceding = df.groupby(ENGINE_KEY).cumcount().to_numpy()
    frames = np.ma.masked_invalid(
        [
            np.where(
                (n_preceding >= lag)[:, None], np.roll(values, lag, axis=0), np.nan
            )
            for lag in range(window)
        ]
    )
    rolling = np.stack(
        [frames.mean(axis=0).filled(0), frames.std(axis=0).filled(0)], axis=2
    )
    return df, np.hstack([np.nan_to_num(values), rolling.reshape(len(df), -1)])


def z_scores(df: pd.DataFrame, reference_df: pd.DataFrame) -> np.ndarray:
    std = reference_df.std(ddof=0).where(reference_df.nunique() > 1, 1.0)
    return ((df - reference_df.mean()) / std).fillna(0.0).to_numpy()


class Ridge:
    """Ridge regression solved by augmented least squares (one extra row per coefficient), not normal equations."""

    def __init__(self, features: np.ndarray, label: pd.Series, l2: float):
        n_features = features.shape[1]
        self.x_mean = features.mean(axis=0)
        self.x_std = np.where(
            np.ptp(features, axis=0) > 1e-11, features.std(axis=0), 1.0
        )
        self.intercept = label.mean()
        design = np.vstack(
            [
                (features - self.x_mean) / self.x_std,
                np.sqrt(l2) * np.identity(n_features),
            ]
        )
        self.coef = np.linalg.lstsq(
            design, np.append(label - self.intercept, np.zeros(n_features))
        )[0]

    def predict(self, features: np.ndarray) -> np.ndarray:
        return (features - self.x_mean) / self.x_std @ self.coef + self.intercept


def fit_ridge_models(
    df: pd.DataFrame, features: np.ndarray, l2: float
) -> dict[str, Ridge]:
    return {
        subset: Ridge(features[group.index], group.rul, l2)
        for subset, group in df.groupby("subset")
    }


def coefficient_table(
    models: dict[str, Ridge], feature_names: list[str]
) -> pd.DataFrame:
    return pd.concat(
        pd.DataFrame(
            {
                "subset": subset,
                "feature_name": feature_names,
                "feature_pos": range(len(feature_names)),
            }
        ).assign(
            coef=model.coef,
            intercept=model.intercept,
            x_mean=model.x_mean,
            x_std=model.x_std,
        )
        for subset, model in models.items()
    )


def predictions(
    models: dict[str, Ridge], df: pd.DataFrame, features: np.ndarray
) -> list[float]:
    return [
        models[subset].predict(x) if subset in models else np.nan
        for subset, x in zip(df.subset, features)
    ]
