(CASE WHEN coffee IN ('pour', 'latte', 'mocha') THEN ${menu_price:coffee} * num_ordered
      ELSE 0 END)::DOUBLE
