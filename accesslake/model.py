"""Fixed vocabulary of the access-log store: entity kinds, allowed enum values,
reject codes and the column layout of the fact table."""

from __future__ import annotations

# Dictionary kinds that a log line's text fields become, in the order the
# fields are stored (the order also decides which bad text is reported first).
LINE_ENTITY_TYPES = (
    "virtual_host",
    "path",
    "query_string",
    "referrer",
    "user_agent",
    "content_type",
)

HOST_TYPE = "host"
UNPARSABLE_TYPE = "unparsable_line"
UNINSERTABLE_TYPE = "uninsertable_line"
BAD_LINE_TYPES = (UNPARSABLE_TYPE, UNINSERTABLE_TYPE)

# All entity kinds the dictionary may hold.
ENTITY_TYPES = (HOST_TYPE,) + LINE_ENTITY_TYPES + BAD_LINE_TYPES

# HTTP verbs the fact table accepts.
HTTP_VERBS = (
    "GET",
    "HEAD",
    "OPTIONS",
    "TRACE",
    "PUT",
    "DELETE",
    "POST",
    "PATCH",
    "CONNECT",
    "PROPFIND",
)

# Protocols the fact table accepts; note the secure variant is spelled HTTPS/3.0.
PROTOCOLS = ("HTTP/1.0", "HTTP/1.1", "HTTP/1.2", "HTTP/1.3", "HTTP/2.0", "HTTPS/3.0")

# Reject codes of a parsed line that cannot be stored, in the order checked.
ERR_TEXT = "invalid_text"
ERR_IP = "invalid_ip"
ERR_TIME = "time_out_of_range"
ERR_METHOD = "invalid_method"
ERR_PROTOCOL = "invalid_protocol"
ERR_STATUS = "status_out_of_range"
ERR_SIZE = "size_out_of_range"
ERR_DURATION = "duration_out_of_range"
ERR_MISSING_HOST = "missing_host"

# Limits of the parsed (unsigned) and stored (signed) integer types.
UINT16_MAX = 65535
UINT64_MAX = 18446744073709551615
SMALLINT_MAX = 32767
BIGINT_MAX = 9223372036854775807

# Outcome of one delivered line in an ingest.
OUT_STORED = "stored"
OUT_UNPARSABLE = "unparsable"
OUT_UNINSERTABLE = "uninsertable"

# Columns of the stored fact table, in storage order; the id columns refer to
# dictionary entries of the kind named in FACT_ID_TYPES.
FACT_COLUMNS = (
    "hostname",
    "virtual_host",
    "remoteip",
    "request_time",
    "method",
    "protocol",
    "path",
    "query_string",
    "status",
    "size",
    "duration_us",
    "referrer",
    "user_agent",
    "content_type",
)

FACT_ID_TYPES = {
    "hostname": HOST_TYPE,
    "virtual_host": "virtual_host",
    "path": "path",
    "query_string": "query_string",
    "referrer": "referrer",
    "user_agent": "user_agent",
    "content_type": "content_type",
}

# Fact columns that must always be filled.
REQUIRED_FACT_COLUMNS = (
    "hostname",
    "virtual_host",
    "remoteip",
    "request_time",
    "method",
    "protocol",
    "path",
    "status",
    "size",
    "duration_us",
)

# Host facts kept in a host entity's detail.
HOST_DETAIL_FIELDS = ("sysname", "release", "version", "machine", "domainname")

# Fields of a user-agent lookup body (the spelling of linux_distibution is the
# lookup service's own).
AGENT_FIELDS = (
    "agent_type",
    "agent_name",
    "agent_version",
    "os_type",
    "os_name",
    "os_versionName",
    "os_versionNumber",
    "os_producer",
    "os_producerURL",
    "linux_distibution",
    "agent_language",
    "agent_languageTag",
)
