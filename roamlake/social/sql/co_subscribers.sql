-- Users with at least two channels in common.
SELECT * FROM channels_in_common WHERE shared_channels >= 2
