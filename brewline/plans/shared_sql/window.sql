date_trunc('$arg', event_time) AS window_start,
date_trunc('$arg', event_time) + INTERVAL 1 $arg AS window_end
