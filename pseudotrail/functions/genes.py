"""Column rules on gene and state names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Name families left out of the usable genes: mitochondrial and ribosomal prefixes, and open
#: reading frames anywhere in the name. Tested on the upper-cased name.
EXCLUDED_PREFIXES = ("MT-", "RPS", "RPL")
EXCLUDED_SUBSTRINGS = ("ORF",)

#: The biotype a usable gene must carry on at least one annotation row.
PROTEIN_CODING = "protein_coding"


def excluded_family(name: Column, prefixes=EXCLUDED_PREFIXES, substrings=EXCLUDED_SUBSTRINGS) -> Column:
    """True when the upper-cased name starts with an excluded prefix or holds an excluded substring."""
    upper = F.upper(name)
    test = F.lit(False)
    for prefix in prefixes:
        test = test | upper.startswith(prefix)
    for part in substrings:
        test = test | upper.contains(part)
    return test


def state_cell_type(state: Column) -> Column:
    """A fate state's cell type: the state with one trailing ``_<digits>`` removed."""
    return F.regexp_replace(state, r"_[0-9]+$", "")
