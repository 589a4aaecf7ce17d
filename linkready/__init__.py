"""Standardize, hash and link person records with PySpark."""

from linkready.functions.folding import FoldTable
from linkready.jobs.csv_cleaning import clean_csv
from linkready.operators.nicknames import NicknameLookup
from linkready.operators.standardize import Standardizer
from linkready.schema import CLEAN_FIELDS, RAW_FIELDS, InputError

__all__ = [
    "CLEAN_FIELDS",
    "RAW_FIELDS",
    "FoldTable",
    "InputError",
    "NicknameLookup",
    "Standardizer",
    "clean_csv",
]
