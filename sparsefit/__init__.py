"""sparsefit: sparse least-squares regression (lasso, ridge, elastic net) on Spark tables.

Examples are read from sparse-format text or from any DataFrame, reshaped into
feature blocks, and trained by distributed block-local coordinate descent.
Coefficients, predictions, objective values and training progress are returned
as ordinary DataFrames.
"""

__version__ = "0.1.0"
