"""Validation of logged requests to the scoring and explanation services."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.numbers import all_of, is_finite


@dataclass(frozen=True)
class ServiceSpec:
    """A service and its required request fields. A field is invalid if it is null, NaN or infinite."""

    name: str
    required: tuple[str, ...]

    def accepted(self, requests: DataFrame) -> DataFrame:
        """Return the requests whose required fields are all valid."""
        return requests.filter(all_of(self._soundness(requests).values()))

    def rejected(self, requests: DataFrame) -> DataFrame:
        """Return the invalid requests, deduplicated, with all their invalid fields listed in ``bad_fields``."""
        field_checks = self._soundness(requests)
        bad_fields = F.concat_ws(
            ",", *[F.when(~is_valid, name) for name, is_valid in field_checks.items()]
        )
        return (
            requests.withColumns(
                {"service": F.lit(self.name), "bad_fields": bad_fields}
            )
            .select("service", "request_id", "requested_at", "bad_fields")
            .filter(F.col("bad_fields") != "")
            .distinct()
        )

    def _soundness(self, requests: DataFrame) -> dict[str, Column]:
        dtypes = dict(requests.dtypes)
        return {
            name: (
                is_finite(name)
                if dtypes[name] in ("double", "float")
                else F.col(name).isNotNull()
            )
            for name in self.required
        }


PREDICT = ServiceSpec(
    "predict", ("user_id", "amount", "merchant", "payment_method", "location")
)
EXPLAIN = ServiceSpec(
    "explain", ("transaction_id", "fraud_probability", "amount", "merchant", "features")
)
