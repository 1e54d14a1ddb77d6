"""Specifications and hyperparameter grids for the six models: two families for each of three labels."""

from dataclasses import dataclass

from tonesieve.schema import LABEL_KINDS, LabelKind

REGRESSION, FOREST = "lr", "rf"

# Hash bucket counts to search for both model families.
FEATURE_WIDTHS = (10, 100, 1000)
DEFAULT_FEATURE_WIDTH = max(FEATURE_WIDTHS)

# Logistic regression: L2 regularisation strengths to search, and the maximum solver iterations.
REG_PARAMS = (0.1, 0.01)
MAX_ITERATIONS = 10

# Random forest: number of trees and maximum tree depth.
NUM_TREES = 10
MAX_DEPTH = 5


@dataclass(frozen=True)
class Setting:
    """A hyperparameter combination: the hash bucket count and, for logistic regression, the L2 penalty."""

    num_features: int
    reg_param: float | None = None


@dataclass(frozen=True)
class ModelSpec:
    """A classifier family paired with the label that it predicts."""

    family: str
    kind: LabelKind

    @property
    def name(self) -> str:
        """The name used in tables and logs, such as 'lr_target'."""
        return f"{self.family}_{self.kind.name}"

    @property
    def title(self) -> str:
        """The name used in the text report, such as 'LR Model 1'."""
        return f"{self.family.upper()} Model {LABEL_KINDS.index(self.kind) + 1}"

    @property
    def grid(self) -> tuple[Setting, ...]:
        """The hyperparameter grid to search. Ties are broken in favour of the earliest entry."""
        reg_params = REG_PARAMS if self.family == REGRESSION else (None,)
        return tuple(
            Setting(num_features, reg_param)
            for num_features in FEATURE_WIDTHS
            for reg_param in reg_params
        )

    @property
    def default_setting(self) -> Setting:
        """The hyperparameters used without tuning: the most hash buckets and the weakest regularisation."""
        return Setting(
            DEFAULT_FEATURE_WIDTH,
            min(REG_PARAMS) if self.family == REGRESSION else None,
        )


REGRESSIONS = LR_TARGET, LR_TYPE, LR_TOPIC = tuple(
    ModelSpec(REGRESSION, kind) for kind in LABEL_KINDS
)
FORESTS = RF_TARGET, RF_TYPE, RF_TOPIC = tuple(
    ModelSpec(FOREST, kind) for kind in LABEL_KINDS
)
MODELS = REGRESSIONS + FORESTS
