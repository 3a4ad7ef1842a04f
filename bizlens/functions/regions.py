"""US state codes grouped into the five regions used by the fraud analysis.

The list has 49 codes: 48 states and DC. AZ and NV are not in it, so their
region is NULL, as is any code not written exactly as listed.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Region name -> state codes of the fraud analysis, in the order it lists them.
STATE_REGIONS = {
    "Northeast": ["ME", "NH", "VT", "MA", "RI", "CT", "NY", "NJ", "PA"],
    "Midwest": ["OH", "IN", "IL", "MI", "WI", "MN", "IA", "MO", "ND", "SD", "NE", "KS"],
    "South": ["DE", "MD", "DC", "VA", "WV", "NC", "SC", "GA", "FL", "AL", "MS", "TN", "KY",
              "AR", "LA", "OK", "TX"],
    "Rocky Mountains": ["MT", "WY", "CO", "NM", "ID", "UT"],
    "Far West": ["WA", "OR", "CA", "HI", "AK"],
}


def region_of(state: Column, mapping: dict[str, list[str]] | None = None) -> Column:
    """Region for a state code; exact match, NULL on a miss or a NULL code."""
    mapping = mapping or STATE_REGIONS
    pairs = [(code, region) for region, codes in mapping.items() for code in codes]
    lookup = F.create_map(*chain.from_iterable((F.lit(c), F.lit(r)) for c, r in pairs))
    return F.when(state.isNotNull(), F.try_element_at(lookup, state))
