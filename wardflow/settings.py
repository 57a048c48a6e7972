"""Study configuration. The defaults are documented in the README."""

import json
from dataclasses import asdict, dataclass, field
from typing import Self

from wardflow.operators.cohort import CohortRules
from wardflow.presets import CHART_ITEMS, LAB_ITEMS, OUTPUT_ITEMS, ItemMap


@dataclass(frozen=True)
class StudySettings:
    """Cohort inclusion criteria and preprocessing options for a study.

    Attributes:
        rules: Minimum age and minimum length of the first stay.
        items: Item ID overrides by feature. Unlisted features use their defaults.
        convert_temperatures: Whether to convert Celsius readings to Fahrenheit.
        pad_codes: Whether to truncate or pad diagnosis codes to five characters before range
            comparison. Range bounds are always padded, so an unpadded '042' sorts before '042  '.
    """

    rules: CohortRules = CohortRules()
    items: ItemMap = field(default_factory=dict)
    convert_temperatures: bool = True
    pad_codes: bool = True

    def __post_init__(self):
        if unknown_features := set(self.items).difference(
            CHART_ITEMS, LAB_ITEMS, OUTPUT_ITEMS
        ):
            raise ValueError(
                f"No item codes can be set for {', '.join(sorted(unknown_features))}"
            )

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse JSON settings, e.g. `{"rules": {"min_age": 18}, "items": {"sodium": [50983]}}`."""
        config = json.loads(text)
        return cls(**config | {"rules": CohortRules(**config.get("rules", {}))})

    def to_json(self) -> str:
        """Serialize the settings to the JSON format accepted by `from_json`."""
        return json.dumps(asdict(self), sort_keys=True)

    def item_map(self, defaults: ItemMap) -> ItemMap:
        """Return the given default item map with this study's overrides applied."""
        return {
            feature: self.items.get(feature, ids) for feature, ids in defaults.items()
        }
