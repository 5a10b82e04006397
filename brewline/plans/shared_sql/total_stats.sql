min(total_amount)::DOUBLE AS min_total_amount, max(total_amount)::DOUBLE AS max_total_amount,
sum(total_amount)::DOUBLE AS sum_total_amount, stddev_pop(total_amount) AS stddev_total_amount
