"""Jobs that write the raw layer and publish the staging layer."""
