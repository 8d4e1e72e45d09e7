"""Derive regions from state codes. A customer's stored region is often wrong; the state is more reliable."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col

from tillwise.functions.rules import first_match

# Brazil's five regions and the codes of their 27 federative units.
STATES_BY_REGION = {
    "Norte": ("AC", "AM", "AP", "PA", "RO", "RR", "TO"),
    "Nordeste": ("AL", "BA", "CE", "MA", "PB", "PE", "PI", "RN", "SE"),
    "Centro-Oeste": ("DF", "GO", "MS", "MT"),
    "Sudeste": ("ES", "MG", "RJ", "SP"),
    "Sul": ("PR", "RS", "SC"),
}


def region_of_state(
    state_col: str, states_by_region: Mapping[str, Sequence[str]] = STATES_BY_REGION
) -> Column:
    """Map the code in ``state_col`` to its region. Matching is exact, so ``sp`` and `` SP`` return null."""
    state_code = col(state_col)
    return first_match(
        (state_code.isin(*states), region)
        for region, states in states_by_region.items()
    )
