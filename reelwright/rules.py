"""Business rules for the analysis."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Configuration for movie cleaning and the scope of the published summaries.

    Attributes:
        tag_column: The list column whose items the summaries are grouped by.
        tag_name: Output column name for a single item of that list.
        latest_year: Movies released after this year are excluded from all results and statistics.
        first_trend_year: First year of the yearly trend; older movies are still included elsewhere.
        filled: Measures whose missing values are imputed.
        fill_strategy: Imputation strategy: ``"mean"``, ``"median"`` or ``"approx_median"``.
        screened: Imputed measures checked for outliers. A movie with an outlier in any of them is dropped.
        sigmas: Outlier threshold, in sample standard deviations from the mean.
        roi_range: ROI values outside this inclusive range are excluded from the average ROI.
    """

    tag_column: str = "genres"
    tag_name: str = "genre"
    latest_year: int = 2023
    first_trend_year: int = 2000
    filled: tuple[str, ...] = (
        "runtime",
        "budget",
        "revenue",
        "vote_count",
        "vote_average",
    )
    fill_strategy: str = "mean"
    screened: tuple[str, ...] = ("budget", "revenue", "vote_count")
    sigmas: float = 3
    roi_range: tuple[float, float] = (-2, 20)

    def __post_init__(self) -> None:
        if unimputed_measures := set(self.screened) - set(self.filled):
            raise ValueError(
                f"screened measures must also be filled: {sorted(unimputed_measures)}"
            )
        if self.first_trend_year > self.latest_year:
            raise ValueError("first_trend_year lies after latest_year")


DEFAULT_RULES = Rules()
