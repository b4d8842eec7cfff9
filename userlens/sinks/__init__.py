"""Writers: idempotent table layouts on shared storage and the topic writer."""
