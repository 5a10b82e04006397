(SELECT max(event_time) - INTERVAL 5 SECOND FROM $arg)
