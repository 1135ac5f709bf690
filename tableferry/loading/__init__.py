"""Load execution: stage planning, batched shard copies and audit logging."""
