"""Configuration shared across jobs."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the anomaly rules. A tick is flagged at or above a threshold."""

    volume: float = 10_000
    relative_spread: float = 0.02
    delay_seconds: float = 60


DEFAULT_THRESHOLDS = Thresholds()

DEFAULT_DATABASE = "market"


@dataclass(frozen=True)
class Site:
    """Where a job stores its tables: a shared storage path, a catalog database, or both."""

    location: str | None = None
    database: str | None = None


# A new, empty database in the session's shared scratch directory.
SCRATCH_SITE = Site()


@dataclass(frozen=True)
class Broker:
    """Bootstrap servers, topic and optional SASL credentials for a Kafka-compatible broker."""

    servers: str
    topic: str = "financial_ticks"
    username: str = ""
    password: str = field(default="", repr=False)
    security_protocol: str = "SASL_SSL"
    sasl_mechanism: str = "PLAIN"

    def options(self) -> dict[str, str]:
        """Return connection options for Spark's Kafka source and sink.

        Authentication is configured only when both username and password are set. An empty address or a
        placeholder such as ``<host:port>`` fails fast instead of waiting for a connection timeout.
        """
        if not self.servers.strip() or set(self.servers) & set("<>"):
            raise ValueError(f"not a broker address: {self.servers!r}")
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username and self.password:
            options["kafka.security.protocol"] = self.security_protocol
            options["kafka.sasl.mechanism"] = self.sasl_mechanism
            options["kafka.sasl.jaas.config"] = self._login()
        return options

    def _login(self) -> str:
        module = (
            "scram.ScramLoginModule"
            if self.sasl_mechanism.startswith("SCRAM")
            else "plain.PlainLoginModule"
        )
        return (
            f"org.apache.kafka.common.security.{module} required "
            f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"
        )


def _quote_jaas_value(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'
