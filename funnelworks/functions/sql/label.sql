-- Upper case without outer spaces.
upper(trim($1, ' '))
