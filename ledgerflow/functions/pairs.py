"""Account-pair expressions used by bilateral netting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def low_account(a: str = "acc_from", b: str = "acc_to") -> Column:
    """The smaller of the two accounts in binary string order."""
    return F.least(F.col(a), F.col(b))


def high_account(a: str = "acc_from", b: str = "acc_to") -> Column:
    """The larger of the two accounts in binary string order."""
    return F.greatest(F.col(a), F.col(b))
