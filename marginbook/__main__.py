from marginbook.cli import main

main()
