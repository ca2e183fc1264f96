"""Loading, auditing and reporting for the snowflake-schema review warehouse."""
