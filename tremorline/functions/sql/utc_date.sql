-- The UTC day of a timestamp, whatever the session's time zone.
make_timestamp(epoch_us($1))::DATE
