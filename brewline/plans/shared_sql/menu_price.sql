CASE $arg WHEN 'pour' THEN 2.50 WHEN 'latte' THEN 4.50 WHEN 'mocha' THEN 5.00 END
